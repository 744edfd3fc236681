-- Revenue per year-month and its percentage of all revenue, 3 places half away from zero.
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS invoice_date, SUM(total) AS total_month_sale FROM invoice GROUP BY 1),
t AS (SELECT CAST(SUM(total) * 100 AS HUGEINT) AS all_cents FROM invoice)
SELECT m.invoice_date, m.total_month_sale,
       CAST(sign(m.total_month_sale) * ((2 * abs(CAST(m.total_month_sale * 100 AS HUGEINT)) * 100000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.001 AS percentage_of_total_sale
FROM m CROSS JOIN t ORDER BY m.invoice_date
