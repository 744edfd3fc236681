-- Per genre name: lines, lines below list price, list and paid revenue and their difference.
SELECT g.name AS genre_name, COUNT(*) AS number_of_lines,
       COUNT(*) FILTER (WHERE il.unit_price < t.unit_price) AS promoted_lines,
       SUM(t.unit_price * il.quantity) AS list_revenue, SUM(il.unit_price * il.quantity) AS paid_revenue,
       SUM(t.unit_price * il.quantity) - SUM(il.unit_price * il.quantity) AS discount
FROM invoice_line il JOIN track t ON t.track_id = il.track_id LEFT JOIN genre g ON g.genre_id = t.genre_id
GROUP BY 1
