-- Growth from 2023 to 2024 for countries with invoices in both years, highest unrounded growth first.
WITH y AS (
  SELECT billing_country, strftime(invoice_date, '%Y') AS year, SUM(total) AS total_sale
  FROM invoice
  WHERE billing_country IN (
          SELECT billing_country FROM invoice WHERE strftime(invoice_date, '%Y') IN ('2023', '2024')
          GROUP BY 1 HAVING COUNT(DISTINCT strftime(invoice_date, '%Y')) = 2)
    AND strftime(invoice_date, '%Y') IN ('2023', '2024')
  GROUP BY 1, 2
), l AS (
  SELECT billing_country, year, total_sale,
         LAG(total_sale) OVER (PARTITION BY billing_country ORDER BY year) AS total_sale_prev_year
  FROM y
), r AS (
  SELECT *, sign(total_sale - total_sale_prev_year)
              * ((2 * abs(CAST((total_sale - total_sale_prev_year) * 100 AS HUGEINT)) * 1000
                  + abs(CAST(total_sale_prev_year * 100 AS HUGEINT)))
                 // (2 * NULLIF(abs(CAST(total_sale_prev_year * 100 AS HUGEINT)), 0)))
              * sign(total_sale_prev_year) AS tenths
  FROM l WHERE total_sale_prev_year IS NOT NULL
)
SELECT billing_country, year, total_sale, total_sale_prev_year,
       CASE WHEN tenths IS NOT NULL THEN
         (CASE WHEN tenths < 0 THEN '-' ELSE '' END) || CAST(abs(tenths) // 10 AS VARCHAR) || '.'
         || CAST(abs(tenths) % 10 AS VARCHAR) || '%' END AS sales_growth
FROM r
ORDER BY (total_sale - total_sale_prev_year) / NULLIF(total_sale_prev_year, 0) DESC NULLS LAST
