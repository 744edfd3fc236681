-- Tracks in the top three levels of units sold within their genre id, ties kept.
WITH s AS (
  SELECT t.genre_id, t.track_id, SUM(il.quantity) AS units_sold
  FROM invoice_line il JOIN track t ON t.track_id = il.track_id
  WHERE t.genre_id IS NOT NULL
  GROUP BY 1, 2
), r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY genre_id ORDER BY units_sold DESC) AS track_rank FROM s)
SELECT genre_id, track_id, units_sold, track_rank FROM r WHERE track_rank <= 3
