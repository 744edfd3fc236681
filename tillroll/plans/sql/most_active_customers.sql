-- Every existing buyer's number of invoice lines, densely ranked from most to fewest.
WITH c AS (
  SELECT i.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
         COUNT(*) AS total_number_of_tracks
  FROM invoice_line il JOIN invoice i ON i.invoice_id = il.invoice_id JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY i.customer_id, b.first_name, b.last_name
)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY total_number_of_tracks DESC) AS BIGINT) AS customer_rank FROM c
