-- One profile per purchasing buyer: span, invoices, spend, mean invoice (3 places), lines, units, line revenue.
WITH inv AS (SELECT i.* FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id),
h AS (
  SELECT customer_id, MIN(invoice_date) AS first_invoice, MAX(invoice_date) AS last_invoice,
         COUNT(*) AS n, SUM(total) AS total_spent, CAST(SUM(total) * 100 AS HUGEINT) AS cents
  FROM inv GROUP BY 1
), l AS (
  SELECT inv.customer_id, COUNT(*) AS lines_bought, SUM(il.quantity) AS units_bought,
         SUM(il.unit_price * il.quantity) AS line_revenue
  FROM invoice_line il JOIN inv ON inv.invoice_id = il.invoice_id GROUP BY 1
)
SELECT h.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       h.first_invoice, h.last_invoice, h.n AS number_of_invoices, h.total_spent,
       CAST(sign(h.cents) * ((2 * abs(h.cents) * 10 + h.n) // (2 * h.n)) AS DECIMAL(38, 0)) * 0.001 AS average_invoice,
       coalesce(l.lines_bought, 0) AS lines_bought, coalesce(l.units_bought, 0) AS units_bought,
       coalesce(l.line_revenue, 0) AS line_revenue
FROM h JOIN buyer b ON b.customer_id = h.customer_id LEFT JOIN l ON l.customer_id = h.customer_id
