-- Per buyer country: purchasing buyers, those with two or more invoices, and their percentage.
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM invoice GROUP BY 1),
s AS (
  SELECT b.country, CAST(COUNT(*) AS HUGEINT) AS buyers, CAST(COUNT(*) FILTER (WHERE c.n >= 2) AS HUGEINT) AS repeat_buyers
  FROM buyer b JOIN c ON c.customer_id = b.customer_id
  GROUP BY 1
)
SELECT country, buyers, repeat_buyers,
       CAST((2 * repeat_buyers * 10000 + buyers) // (2 * buyers) AS DECIMAL(38, 0)) * 0.01 AS repeat_percentage
FROM s
