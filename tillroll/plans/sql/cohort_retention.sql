-- Per first-purchase-month cohort and month distance: active buyers and their share of the cohort.
WITH a AS (
  SELECT DISTINCT i.customer_id, year(i.invoice_date) * 12 + month(i.invoice_date) - 1 AS m
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
), firsts AS (SELECT customer_id, MIN(m) AS cm FROM a GROUP BY 1),
sizes AS (SELECT cm, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
per AS (
  SELECT f.cm, a.m - f.cm AS k, COUNT(*) AS active_customers
  FROM a JOIN firsts f ON f.customer_id = a.customer_id GROUP BY 1, 2
)
SELECT printf('%04d-%02d', per.cm // 12, per.cm % 12 + 1) AS cohort_month, CAST(per.k AS INTEGER) AS months_since_first,
       s.cohort_size, per.active_customers,
       CAST((2 * CAST(per.active_customers AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38, 0))
         * 0.01 AS retention_percentage
FROM per JOIN sizes s ON s.cm = per.cm
