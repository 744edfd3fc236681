-- Revenue per month of the year, all years pooled, and its percentage of all revenue.
WITH m AS (SELECT CAST(month(invoice_date) AS INTEGER) AS month_of_year, SUM(total) AS total_month_sale FROM invoice GROUP BY 1),
t AS (SELECT CAST(SUM(total) * 100 AS HUGEINT) AS all_cents FROM invoice)
SELECT m.month_of_year, m.total_month_sale,
       CAST(sign(m.total_month_sale) * ((2 * abs(CAST(m.total_month_sale * 100 AS HUGEINT)) * 100000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.001 AS percentage_of_total_sale
FROM m CROSS JOIN t ORDER BY 1
