-- Per composer: distinct sold tracks, units, line revenue and its share of all line revenue (2 places).
WITH t AS (SELECT CAST(SUM(unit_price * quantity) * 100 AS HUGEINT) AS all_cents FROM invoice_line),
c AS (
  SELECT tr.composer, COUNT(DISTINCT il.track_id) AS tracks_sold, SUM(il.quantity) AS units_sold,
         SUM(il.unit_price * il.quantity) AS composer_revenue
  FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id
  GROUP BY 1
)
SELECT c.composer, c.tracks_sold, c.units_sold, c.composer_revenue,
       CAST(sign(c.composer_revenue) * ((2 * abs(CAST(c.composer_revenue * 100 AS HUGEINT)) * 10000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_total
FROM c CROSS JOIN t
