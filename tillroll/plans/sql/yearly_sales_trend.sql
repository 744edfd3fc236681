-- Revenue and invoices per year present, with the change from the previous year present.
WITH y AS (SELECT strftime(invoice_date, '%Y') AS year, SUM(total) AS total_sale, COUNT(*) AS number_of_invoices
           FROM invoice GROUP BY 1)
SELECT year, total_sale, number_of_invoices, total_sale - LAG(total_sale) OVER (ORDER BY year) AS prev_year_diff
FROM y ORDER BY year
