SELECT invoice_id, customer_id, invoice_date, SUM(total) OVER period AS trailing_spend, COUNT(*) OVER period AS trailing_invoices
FROM invoice
WINDOW period AS (PARTITION BY customer_id ORDER BY invoice_date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)
