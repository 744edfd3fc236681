-- Invoice lines with their invoice, track and (possibly missing) genre, and line revenue.
SELECT il.invoice_id, i.customer_id, i.invoice_date, il.track_id, t.name AS track_name, t.album_id, t.genre_id,
       g.name AS genre_name, il.unit_price, il.quantity, il.unit_price * il.quantity AS line_revenue
FROM invoice_line il
JOIN invoice i ON i.invoice_id = il.invoice_id
JOIN track t ON t.track_id = il.track_id
LEFT JOIN genre g ON g.genre_id = t.genre_id
