-- Line revenue per genre name and month, and the change from that genre's previous month present.
WITH m AS (
  SELECT g.name AS genre_name, strftime(i.invoice_date, '%Y-%m') AS invoice_month,
         SUM(il.unit_price * il.quantity) AS genre_revenue
  FROM invoice_line il
  JOIN invoice i ON i.invoice_id = il.invoice_id
  JOIN track t ON t.track_id = il.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY 1, 2
)
SELECT genre_name, invoice_month, genre_revenue,
       genre_revenue - LAG(genre_revenue) OVER (PARTITION BY genre_name ORDER BY invoice_month) AS prev_month_diff
FROM m
