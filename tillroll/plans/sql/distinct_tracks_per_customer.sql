-- Distinct tracks and lines per customer id, over lines whose invoice exists.
SELECT i.customer_id, COUNT(DISTINCT il.track_id) AS distinct_tracks, COUNT(*) AS number_of_lines
FROM invoice_line il JOIN invoice i ON i.invoice_id = il.invoice_id
GROUP BY 1
