-- Top three spend levels per year among buyers that exist, ties kept.
WITH spend AS (
  SELECT customer_id, strftime(invoice_date, '%Y') AS invoice_year, SUM(total) AS total_spendings
  FROM invoice GROUP BY 1, 2
), ranked AS (
  SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer,
         s.invoice_year, s.total_spendings,
         DENSE_RANK() OVER (PARTITION BY s.invoice_year ORDER BY s.total_spendings DESC) AS r
  FROM spend s JOIN buyer b ON b.customer_id = s.customer_id
)
SELECT customer_id, customer, invoice_year, total_spendings, CAST(r AS BIGINT) AS yearly_customer_rank
FROM ranked WHERE r <= 3
