-- Mean units per sold track by title-length band, rounded half away from zero to 3 places.
WITH sold AS (
  SELECT il.track_id, SUM(il.quantity) AS units FROM invoice_line il GROUP BY 1
), banded AS (
  SELECT CASE WHEN length(t.name) <= 10 THEN 'very short' WHEN length(t.name) <= 30 THEN 'short'
              WHEN length(t.name) <= 60 THEN 'medium' WHEN length(t.name) <= 100 THEN 'long'
              ELSE 'very long' END AS title_length, s.units
  FROM sold s JOIN track t ON t.track_id = s.track_id
), g AS (SELECT title_length, CAST(SUM(units) AS HUGEINT) AS n, CAST(COUNT(*) AS HUGEINT) AS d FROM banded GROUP BY 1)
SELECT title_length, CAST(((2 * n * 1000 + d) // (2 * d)) AS DECIMAL(38, 0)) * 0.001 AS average_sale
FROM g ORDER BY average_sale DESC
