-- Top three spend levels per month among buyers that exist, ties kept.
WITH spend AS (
  SELECT customer_id, strftime(invoice_date, '%Y-%m') AS invoice_month, SUM(total) AS total_spendings
  FROM invoice GROUP BY 1, 2
), ranked AS (
  SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer,
         s.invoice_month, s.total_spendings,
         DENSE_RANK() OVER (PARTITION BY s.invoice_month ORDER BY s.total_spendings DESC) AS r
  FROM spend s JOIN buyer b ON b.customer_id = s.customer_id
)
SELECT customer_id, customer, invoice_month, total_spendings, CAST(r AS BIGINT) AS monthly_customer_rank
FROM ranked WHERE r BETWEEN 1 AND 3
