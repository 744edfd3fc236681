WITH spelled AS (
    SELECT billing_country, nullif(trim(billing_country, ' ' || chr(9) || chr(10) || chr(13)), '') AS spelling FROM invoice
), ranked AS (
    SELECT lower(spelling) AS country, spelling, row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS place
    FROM spelled WHERE spelling IS NOT NULL GROUP BY spelling
)
SELECT billing_country, any_value(r.spelling), count(*)
FROM spelled s LEFT JOIN ranked r ON lower(s.spelling) = r.country AND r.place = 1
GROUP BY billing_country
