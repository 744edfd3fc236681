-- Per month: buyers first buying, revenue of first-moment invoices and of later invoices.
WITH i AS (
  SELECT i.customer_id, i.invoice_date, i.total,
         MIN(i.invoice_date) OVER (PARTITION BY i.customer_id) AS first_date
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
)
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month,
       COUNT(DISTINCT customer_id) FILTER (WHERE invoice_date = first_date) AS new_customers,
       coalesce(SUM(total) FILTER (WHERE invoice_date = first_date), 0) AS new_customer_revenue,
       coalesce(SUM(total) FILTER (WHERE invoice_date > first_date), 0) AS returning_customer_revenue
FROM i GROUP BY 1
