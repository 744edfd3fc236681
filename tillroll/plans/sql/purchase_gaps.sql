-- Every gap between consecutive invoices of an existing buyer, longest first.
WITH seq AS (
  SELECT customer_id, invoice_date,
         LAG(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS previous_invoice_date
  FROM invoice
)
SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       s.invoice_date, s.previous_invoice_date, s.invoice_date - s.previous_invoice_date AS time_diff_from_last_invoice
FROM seq s JOIN buyer b ON b.customer_id = s.customer_id
WHERE s.previous_invoice_date IS NOT NULL
ORDER BY time_diff_from_last_invoice DESC
