-- Per store table: rows, rows beyond the distinct ones, rows with a non-NULL reference naming no row.
SELECT 'buyer' AS table_name, (SELECT COUNT(*) FROM buyer) AS rows_read,
       (SELECT COUNT(*) FROM buyer) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM buyer)) AS duplicate_rows,
       0 AS dangling_rows
UNION ALL
SELECT 'invoice', (SELECT COUNT(*) FROM invoice),
       (SELECT COUNT(*) FROM invoice) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice)),
       (SELECT COUNT(*) FROM invoice i
        WHERE i.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyer b WHERE b.customer_id = i.customer_id))
UNION ALL
SELECT 'invoice_line', (SELECT COUNT(*) FROM invoice_line),
       (SELECT COUNT(*) FROM invoice_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_line)),
       (SELECT COUNT(*) FROM invoice_line il
        WHERE (il.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = il.invoice_id))
           OR (il.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = il.track_id)))
UNION ALL
SELECT 'track', (SELECT COUNT(*) FROM track),
       (SELECT COUNT(*) FROM track) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM track)),
       (SELECT COUNT(*) FROM track t
        WHERE (t.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album a WHERE a.album_id = t.album_id))
           OR (t.genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genre g WHERE g.genre_id = t.genre_id)))
UNION ALL
SELECT 'album', (SELECT COUNT(*) FROM album),
       (SELECT COUNT(*) FROM album) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM album)), 0
UNION ALL
SELECT 'genre', (SELECT COUNT(*) FROM genre),
       (SELECT COUNT(*) FROM genre) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM genre)), 0
