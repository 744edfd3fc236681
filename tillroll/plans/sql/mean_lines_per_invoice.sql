-- Per buyer, the mean line count of their invoices that have lines, 3 places half away from zero.
WITH per_invoice AS (SELECT invoice_id, COUNT(*) AS lines FROM invoice_line GROUP BY 1),
s AS (
  SELECT b.customer_id, CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(p.lines) AS HUGEINT) AS total_lines
  FROM per_invoice p JOIN invoice i ON i.invoice_id = p.invoice_id JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY 1
)
SELECT customer_id, n AS number_of_invoices,
       CAST((2 * total_lines * 1000 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.001 AS average_lines
FROM s
