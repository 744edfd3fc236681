-- Pearson correlation of whole track seconds with line revenue, one point per line.
WITH p AS (
  SELECT CAST((tr.milliseconds - tr.milliseconds % 1000) // 1000 AS DOUBLE) AS x,
         CAST(il.unit_price * il.quantity AS DOUBLE) AS y
  FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id WHERE tr.milliseconds IS NOT NULL
)
SELECT CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS track_length_sale_correlation
FROM p
