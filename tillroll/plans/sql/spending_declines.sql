-- The ten smallest changes of spend between consecutive purchase moments of existing buyers.
WITH g AS (SELECT customer_id, invoice_date, SUM(total) AS monthly_spending FROM invoice GROUP BY 1, 2),
s AS (
  SELECT customer_id, invoice_date, strftime(invoice_date, '%Y-%m') AS invoice_month, monthly_spending,
         LAG(strftime(invoice_date, '%Y-%m')) OVER w AS previous_invoice_month,
         LAG(monthly_spending) OVER w AS previous_monthly_spending
  FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)
)
SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       s.invoice_month, s.monthly_spending, s.previous_invoice_month, s.previous_monthly_spending,
       s.monthly_spending - s.previous_monthly_spending AS difference_previous_monthly_spending
FROM s JOIN buyer b ON b.customer_id = s.customer_id
ORDER BY difference_previous_monthly_spending ASC NULLS LAST, s.customer_id, s.invoice_date
LIMIT 10
