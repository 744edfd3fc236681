-- Line revenue per album artist over the revenue of all lines (2 places), densely ranked from highest.
WITH t AS (SELECT CAST(SUM(unit_price * quantity) * 100 AS HUGEINT) AS all_cents FROM invoice_line),
a AS (
  SELECT al.artist_name, SUM(il.unit_price * il.quantity) AS artist_revenue
  FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id JOIN album al ON al.album_id = tr.album_id
  GROUP BY 1
)
SELECT a.artist_name, a.artist_revenue,
       CAST(sign(a.artist_revenue) * ((2 * abs(CAST(a.artist_revenue * 100 AS HUGEINT)) * 10000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_total,
       CAST(DENSE_RANK() OVER (ORDER BY a.artist_revenue DESC) AS BIGINT) AS artist_rank
FROM a CROSS JOIN t
