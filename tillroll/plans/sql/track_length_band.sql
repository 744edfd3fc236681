-- Title length in characters and its band at 10, 30, 60 and 100 characters.
SELECT track_id, CAST(length(name) AS INTEGER) AS name_length,
       CASE WHEN length(name) <= 10 THEN 'very short'
            WHEN length(name) <= 30 THEN 'short'
            WHEN length(name) <= 60 THEN 'medium'
            WHEN length(name) <= 100 THEN 'long'
            ELSE 'very long' END AS title_length
FROM track
