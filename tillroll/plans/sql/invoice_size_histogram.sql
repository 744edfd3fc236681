-- Invoices by number of lines (0 without lines) and their share of all invoices (2 places).
WITH l AS (SELECT invoice_id, COUNT(*) AS n FROM invoice_line GROUP BY 1),
g AS (
  SELECT coalesce(l.n, 0) AS lines_per_invoice, CAST(COUNT(*) AS HUGEINT) AS number_of_invoices
  FROM invoice i LEFT JOIN l ON l.invoice_id = i.invoice_id GROUP BY 1
), t AS (SELECT SUM(number_of_invoices) AS all_n FROM g)
SELECT g.lines_per_invoice, g.number_of_invoices,
       CAST((2 * g.number_of_invoices * 10000 + t.all_n) // (2 * t.all_n) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_invoices
FROM g CROSS JOIN t
