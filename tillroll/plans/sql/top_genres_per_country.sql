-- Per billing country, genres in the top three levels of line revenue, ties kept.
WITH s AS (
  SELECT i.billing_country, g.genre_id, g.name AS genre_name, SUM(il.unit_price * il.quantity) AS genre_revenue
  FROM invoice_line il
  JOIN invoice i ON i.invoice_id = il.invoice_id
  JOIN track t ON t.track_id = il.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  WHERE i.billing_country IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY billing_country ORDER BY genre_revenue DESC) AS genre_rank FROM s)
SELECT billing_country, genre_id, genre_name, genre_revenue, genre_rank FROM r WHERE genre_rank <= 3
