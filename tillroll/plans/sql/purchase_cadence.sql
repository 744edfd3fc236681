-- Per repeat buyer: mean gap between consecutive invoices, its dense rank and the number of gaps.
WITH seq AS (
  SELECT customer_id, invoice_date,
         LAG(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS prev
  FROM invoice
), g AS (
  SELECT customer_id, SUM(epoch_us(invoice_date) - epoch_us(prev)) AS span_us, COUNT(*) AS gaps
  FROM seq WHERE prev IS NOT NULL GROUP BY 1
)
SELECT g.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS concat,
       to_microseconds(CAST((2 * span_us + gaps) // (2 * gaps) AS BIGINT)) AS average_time_between_purchases,
       CAST(DENSE_RANK() OVER (ORDER BY CAST(span_us AS DOUBLE) / gaps) AS BIGINT) AS customer_rank_avg_time,
       gaps AS number_of_invoices
FROM g JOIN buyer b ON b.customer_id = g.customer_id
