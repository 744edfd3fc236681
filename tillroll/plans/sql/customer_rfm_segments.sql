-- Recency (days to the store's latest invoice), frequency and spend per purchasing buyer, scored by NTILE(5).
WITH per AS (
  SELECT i.customer_id, MAX(i.invoice_date) AS last_date, COUNT(*) AS frequency, SUM(i.total) AS monetary
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY 1
), s AS (
  SELECT per.*, CAST(date_diff('day', CAST(last_date AS DATE), CAST((SELECT MAX(last_date) FROM per) AS DATE)) AS INTEGER)
         AS recency_days
  FROM per
), scored AS (
  SELECT *,
         CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS recency_score,
         CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS frequency_score,
         CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS monetary_score
  FROM s
)
SELECT sc.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       sc.recency_days, sc.frequency, sc.monetary, sc.recency_score, sc.frequency_score, sc.monetary_score,
       CAST(sc.recency_score AS VARCHAR) || CAST(sc.frequency_score AS VARCHAR) || CAST(sc.monetary_score AS VARCHAR)
         AS rfm_segment
FROM scored sc JOIN buyer b ON b.customer_id = sc.customer_id
