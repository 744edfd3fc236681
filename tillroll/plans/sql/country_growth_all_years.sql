-- Growth of every country and year over the preceding calendar year, ranked within the year.
WITH y AS (
  SELECT billing_country, year(invoice_date) AS y, SUM(total) AS total_sale
  FROM invoice WHERE billing_country IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT a.billing_country, CAST(a.y AS VARCHAR) AS year, a.total_sale, b.total_sale AS total_sale_prev_year
  FROM y a JOIN y b ON b.billing_country = a.billing_country AND b.y = a.y - 1
), r AS (
  SELECT *, sign(total_sale - total_sale_prev_year)
              * ((2 * abs(CAST((total_sale - total_sale_prev_year) * 100 AS HUGEINT)) * 1000
                  + abs(CAST(total_sale_prev_year * 100 AS HUGEINT)))
                 // (2 * NULLIF(abs(CAST(total_sale_prev_year * 100 AS HUGEINT)), 0)))
              * sign(total_sale_prev_year) AS tenths,
         CAST(total_sale - total_sale_prev_year AS DOUBLE) / NULLIF(CAST(total_sale_prev_year AS DOUBLE), 0) AS growth
  FROM p
)
SELECT billing_country, year, total_sale, total_sale_prev_year,
       CASE WHEN tenths IS NOT NULL THEN
         (CASE WHEN tenths < 0 THEN '-' ELSE '' END) || CAST(abs(tenths) // 10 AS VARCHAR) || '.'
         || CAST(abs(tenths) % 10 AS VARCHAR) || '%' END AS sales_growth,
       CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY growth DESC NULLS LAST) AS BIGINT) AS growth_rank
FROM r
