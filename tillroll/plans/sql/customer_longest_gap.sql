-- Each repeat buyer's longest gap between consecutive invoices; the earliest gap end among ties.
WITH seq AS (
  SELECT i.customer_id, i.invoice_date AS gap_end,
         LAG(i.invoice_date) OVER (PARTITION BY i.customer_id ORDER BY i.invoice_date, i.invoice_id) AS gap_start
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
), gaps AS (
  SELECT customer_id, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_end) AS r
  FROM seq WHERE gap_start IS NOT NULL
)
SELECT g.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name,
       g.gap_start, g.gap_end, to_microseconds(g.gap_us) AS longest_gap
FROM gaps g JOIN buyer b ON b.customer_id = g.customer_id
WHERE g.r = 1
