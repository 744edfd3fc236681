-- Percentage of invoices on each weekday, names padded to nine characters.
WITH d AS (SELECT rpad(dayname(invoice_date), 9, ' ') AS invoice_day, CAST(COUNT(*) AS HUGEINT) AS n FROM invoice GROUP BY 1),
t AS (SELECT CAST(COUNT(*) AS HUGEINT) AS all_n FROM invoice)
SELECT d.invoice_day, CAST(((2 * d.n * 10000 + t.all_n) // (2 * t.all_n)) AS DECIMAL(38, 0)) * 0.01 AS invoice_percentage
FROM d CROSS JOIN t ORDER BY 2 DESC
