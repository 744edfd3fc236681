-- Buyer-months whose spend is below the buyer's previous month with purchases.
WITH m AS (
  SELECT i.customer_id, strftime(i.invoice_date, '%Y-%m') AS invoice_month, SUM(i.total) AS monthly_spending
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY 1, 2
), s AS (
  SELECT *, LAG(invoice_month) OVER w AS previous_invoice_month, LAG(monthly_spending) OVER w AS previous_monthly_spending
  FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month)
)
SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       s.invoice_month, s.monthly_spending, s.previous_invoice_month, s.previous_monthly_spending,
       s.monthly_spending - s.previous_monthly_spending AS difference_previous_monthly_spending
FROM s JOIN buyer b ON b.customer_id = s.customer_id
WHERE s.monthly_spending < s.previous_monthly_spending
