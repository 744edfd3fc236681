-- Invoices dated on any day from 2023-01-01 to 2023-12-31, times on the last day included.
SELECT invoice_id, customer_id, invoice_date, total
FROM invoice
WHERE invoice_date >= TIMESTAMP '2023-01-01 00:00:00' AND invoice_date < TIMESTAMP '2024-01-01 00:00:00'
