-- Invoices whose header total differs from the sum of their lines (0.00 without lines).
WITH l AS (SELECT invoice_id, SUM(unit_price * quantity) AS line_total FROM invoice_line GROUP BY 1)
SELECT i.invoice_id, i.total, coalesce(l.line_total, 0) AS line_total, i.total - coalesce(l.line_total, 0) AS difference
FROM invoice i LEFT JOIN l ON l.invoice_id = i.invoice_id
WHERE i.total <> coalesce(l.line_total, 0)
