-- Sum and count of invoices per customer id and YYYY-MM of invoice_date.
SELECT customer_id, strftime(invoice_date, '%Y-%m') AS invoice_month,
       SUM(total) AS total_spendings, COUNT(*) AS number_of_invoices
FROM invoice GROUP BY 1, 2
