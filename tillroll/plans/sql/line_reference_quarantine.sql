-- Invoice lines whose invoice or track row does not exist, with which one is missing.
WITH f AS (
  SELECT il.*,
         NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = il.invoice_id) AS missing_invoice,
         NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = il.track_id) AS missing_track
  FROM invoice_line il
)
SELECT invoice_id, track_id, unit_price, quantity, missing_invoice, missing_track
FROM f WHERE missing_invoice OR missing_track
