-- Per existing buyer: first and last invoice, the span and the invoice count.
SELECT i.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       MIN(i.invoice_date) AS first_invoice, MAX(i.invoice_date) AS last_invoice,
       MAX(i.invoice_date) - MIN(i.invoice_date) AS time_between_first_and_last_invoice,
       COUNT(*) AS number_of_invoices
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
GROUP BY i.customer_id, b.first_name, b.last_name
