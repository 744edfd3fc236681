-- Track length in whole seconds (toward zero) and its one-minute band.
WITH s AS (SELECT track_id, CAST(trunc(milliseconds / 1000) AS BIGINT) AS secs FROM track)
SELECT track_id, secs AS track_length_seconds,
       CASE WHEN secs BETWEEN 0 AND 59 THEN 'Less than 1 minute'
            WHEN secs BETWEEN 60 AND 119 THEN 'Between 1 and 2 minutes'
            WHEN secs BETWEEN 120 AND 179 THEN 'Between 2 and 3 minutes'
            WHEN secs BETWEEN 180 AND 239 THEN 'Between 3 and 4 minutes'
            WHEN secs BETWEEN 240 AND 299 THEN 'Between 4 and 5 minutes'
            ELSE 'Over 5 minutes' END AS lenth_category
FROM s
