-- The ten albums with the most line revenue, ties by album id.
SELECT a.album_id, SUM(il.unit_price * il.quantity) AS total_album_revenue
FROM invoice_line il JOIN track tr ON tr.track_id = il.track_id JOIN album a ON a.album_id = tr.album_id
GROUP BY 1 ORDER BY total_album_revenue DESC, a.album_id LIMIT 10
