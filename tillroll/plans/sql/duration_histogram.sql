-- Catalogue tracks per one-minute length band with percentages, 2 places half away from zero.
WITH s AS (SELECT (milliseconds - milliseconds % 1000) // 1000 AS sec FROM track),
b AS (
  SELECT CASE WHEN sec BETWEEN 0 AND 59 THEN 'Less than 1 minute'
              WHEN sec BETWEEN 60 AND 119 THEN 'Between 1 and 2 minutes'
              WHEN sec BETWEEN 120 AND 179 THEN 'Between 2 and 3 minutes'
              WHEN sec BETWEEN 180 AND 239 THEN 'Between 3 and 4 minutes'
              WHEN sec BETWEEN 240 AND 299 THEN 'Between 4 and 5 minutes'
              ELSE 'Over 5 minutes' END AS lenth_category
  FROM s
), g AS (SELECT lenth_category, COUNT(*) AS number_of_tracks FROM b GROUP BY 1),
t AS (SELECT CAST(COUNT(*) AS HUGEINT) AS all_n FROM track)
SELECT g.lenth_category, g.number_of_tracks,
       CAST(((2 * CAST(g.number_of_tracks AS HUGEINT) * 10000 + t.all_n) // (2 * t.all_n)) AS DECIMAL(38, 0)) * 0.01
         AS percentage_of_total
FROM g CROSS JOIN t ORDER BY 3 DESC
