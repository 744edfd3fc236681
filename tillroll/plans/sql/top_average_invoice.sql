-- Buyers in the five highest levels of mean invoice total rounded half away from zero to 3 places.
WITH per AS (
  SELECT customer_id, CAST(SUM(total) * 100 AS HUGEINT) AS cents, CAST(COUNT(*) AS HUGEINT) AS n
  FROM invoice GROUP BY 1
), named AS (
  SELECT p.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer,
         CAST(sign(p.cents) * ((2 * abs(p.cents) * 1000 + 100 * p.n) // (200 * p.n)) AS DECIMAL(38, 0)) * 0.001 AS total_avg
  FROM per p JOIN buyer b ON b.customer_id = p.customer_id
), ranked AS (SELECT *, DENSE_RANK() OVER (ORDER BY total_avg DESC) AS r FROM named)
SELECT customer_id, customer, total_avg, CAST(r AS BIGINT) AS customer_rank FROM ranked WHERE r BETWEEN 1 AND 5
ORDER BY total_avg DESC
