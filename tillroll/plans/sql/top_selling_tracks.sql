-- The ten tracks with the most units sold, equal units by track id.
SELECT t.track_id, t.name AS track_name, SUM(il.quantity) AS units_sold
FROM invoice_line il JOIN track t ON t.track_id = il.track_id
GROUP BY 1, 2
ORDER BY 3 DESC, 1
LIMIT 10
