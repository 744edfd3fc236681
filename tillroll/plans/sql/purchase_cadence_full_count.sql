-- Per repeat buyer: (last - first invoice) / (invoices - 1), its dense rank from shortest, all invoices.
WITH s AS (
  SELECT i.customer_id, epoch_us(MAX(i.invoice_date)) - epoch_us(MIN(i.invoice_date)) AS span_us,
         COUNT(*) AS n
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT s.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       to_microseconds(CAST((2 * s.span_us + (s.n - 1)) // (2 * (s.n - 1)) AS BIGINT)) AS average_time_between_purchases,
       CAST(DENSE_RANK() OVER (ORDER BY CAST(s.span_us AS DOUBLE) / (s.n - 1)) AS BIGINT) AS customer_rank_avg_time,
       s.n AS number_of_invoices
FROM s JOIN buyer b ON b.customer_id = s.customer_id
