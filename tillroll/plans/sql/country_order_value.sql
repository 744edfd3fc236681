-- Per billing country: mean invoice (16 places), count, revenue and share of revenue (2 places).
WITH c AS (
  SELECT billing_country, COUNT(*) AS number_of_invoices, SUM(total) AS total_sale,
         CAST(SUM(total) * 100 AS HUGEINT) AS cents
  FROM invoice GROUP BY 1
), t AS (SELECT CAST(SUM(total) * 100 AS HUGEINT) AS all_cents FROM invoice),
q AS (
  SELECT c.*, t.all_cents,
         sign(c.cents) * ((2 * abs(c.cents) * CAST(10000000000000000 AS HUGEINT) + 100 * c.number_of_invoices)
                          // (200 * c.number_of_invoices)) AS avg_units
  FROM c CROSS JOIN t
)
SELECT billing_country,
       CAST(CAST(avg_units // CAST(10000000000000000 AS HUGEINT) AS VARCHAR) || '.'
            || lpad(CAST(avg_units % CAST(10000000000000000 AS HUGEINT) AS VARCHAR), 16, '0') AS DECIMAL(38, 16))
         AS average_total_sale,
       number_of_invoices, total_sale,
       CAST(sign(cents) * ((2 * abs(cents) * 10000 + all_cents) // (2 * NULLIF(all_cents, 0))) AS DECIMAL(38, 0)) * 0.01
         AS total_sale_percentrage_of_market
FROM q
