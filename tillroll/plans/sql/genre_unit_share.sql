-- Units per genre id over all units sold, 2 places half away from zero.
WITH t AS (SELECT CAST(SUM(quantity) AS HUGEINT) AS all_units FROM invoice_line),
g AS (
  SELECT gn.genre_id, gn.name AS genre_name, CAST(SUM(il.quantity) AS BIGINT) AS number_of_tracks_sold
  FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id JOIN genre gn ON gn.genre_id = tr.genre_id
  GROUP BY 1, 2
)
SELECT g.genre_id, g.genre_name, g.number_of_tracks_sold,
       CAST(((2 * CAST(g.number_of_tracks_sold AS HUGEINT) * 10000 + t.all_units) // (2 * NULLIF(t.all_units, 0)))
            AS DECIMAL(38, 0)) * 0.01 AS pertentage_of_market
FROM g CROSS JOIN t ORDER BY 4 DESC
