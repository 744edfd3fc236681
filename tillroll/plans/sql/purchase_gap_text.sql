-- Gaps between consecutive invoices of existing buyers as JSON text of days, hours, minutes, seconds.
WITH seq AS (
  SELECT i.customer_id, i.invoice_date,
         LAG(i.invoice_date) OVER (PARTITION BY i.customer_id ORDER BY i.invoice_date, i.invoice_id) AS previous_invoice_date
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
), g AS (
  SELECT *, epoch_us(invoice_date) - epoch_us(previous_invoice_date) AS us FROM seq
  WHERE previous_invoice_date IS NOT NULL
), p AS (
  SELECT *, us // 86400000000 AS d, (us % 86400000000) // 3600000000 AS h, (us % 3600000000) // 60000000 AS mi,
         us % 60000000 AS su
  FROM g
)
SELECT customer_id, invoice_date, previous_invoice_date,
       '{' || concat_ws(',',
         CASE WHEN d <> 0 THEN '"days":' || CAST(d AS VARCHAR) END,
         CASE WHEN h <> 0 THEN '"hours":' || CAST(h AS VARCHAR) END,
         CASE WHEN mi <> 0 THEN '"minutes":' || CAST(mi AS VARCHAR) END,
         CASE WHEN su <> 0 THEN '"seconds":' || CASE WHEN su % 1000000 = 0 THEN CAST(su // 1000000 AS VARCHAR)
              ELSE rtrim(CAST(su // 1000000 AS VARCHAR) || '.' || lpad(CAST(su % 1000000 AS VARCHAR), 6, '0'), '0') END
         END) || '}' AS gap_json
FROM p
