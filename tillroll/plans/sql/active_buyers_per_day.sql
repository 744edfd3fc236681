WITH spans AS (
  SELECT CAST(MIN(invoice_date) AS DATE) AS first_day, CAST(MAX(invoice_date) AS DATE) AS last_day
  FROM invoice WHERE customer_id IN (SELECT customer_id FROM buyer) GROUP BY customer_id
), days AS (
  SELECT CAST(UNNEST(generate_series(MIN(first_day), MAX(last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), counted AS (
  SELECT day, COUNT(first_day) AS active_buyers, COUNT(*) FILTER (first_day = day) AS first_purchases,
         COUNT(*) FILTER (last_day = day) AS last_purchases
  FROM days LEFT JOIN spans ON day BETWEEN first_day AND last_day GROUP BY day
)
SELECT *, active_buyers = MAX(active_buyers) OVER () AS is_peak FROM counted
