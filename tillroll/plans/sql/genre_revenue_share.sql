-- Line revenue per genre name over the revenue of all lines, 2 places half away from zero.
WITH t AS (SELECT CAST(SUM(unit_price * quantity) * 100 AS HUGEINT) AS all_cents FROM invoice_line),
g AS (
  SELECT gn.name AS genre_name, SUM(il.unit_price * il.quantity) AS genre_sale_value
  FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id JOIN genre gn ON gn.genre_id = tr.genre_id
  GROUP BY 1
)
SELECT g.genre_name, g.genre_sale_value,
       CAST(sign(g.genre_sale_value) * ((2 * abs(CAST(g.genre_sale_value * 100 AS HUGEINT)) * 10000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_total_sale_value
FROM g CROSS JOIN t ORDER BY 3 DESC
