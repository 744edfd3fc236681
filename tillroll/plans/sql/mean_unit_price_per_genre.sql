-- Mean unit price per line by the genre id of its track, 4 places half away from zero.
WITH s AS (
  SELECT t.genre_id, CAST(SUM(il.unit_price) * 100 AS HUGEINT) AS cents, CAST(COUNT(*) AS HUGEINT) AS n
  FROM invoice_line il JOIN track t ON t.track_id = il.track_id
  GROUP BY 1
)
SELECT genre_id, CAST(sign(cents) * ((2 * abs(cents) * 100 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.0001
         AS average_unit_price,
       n AS number_of_lines
FROM s
