-- Per billing country, line revenue per genre name over all the country's line revenue, 2 places.
WITH lines AS (
  SELECT i.billing_country, il.track_id, il.unit_price * il.quantity AS revenue
  FROM invoice_line il JOIN invoice i ON i.invoice_id = il.invoice_id
  WHERE i.billing_country IS NOT NULL
), d AS (SELECT billing_country, CAST(SUM(revenue) * 100 AS HUGEINT) AS all_cents FROM lines GROUP BY 1),
n AS (
  SELECT l.billing_country, g.name AS genre_name, SUM(l.revenue) AS genre_revenue
  FROM lines l JOIN track t ON t.track_id = l.track_id JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY 1, 2
)
SELECT n.billing_country, n.genre_name, n.genre_revenue,
       CAST(sign(n.genre_revenue) * sign(d.all_cents)
            * ((2 * abs(CAST(n.genre_revenue * 100 AS HUGEINT)) * 10000 + abs(d.all_cents))
               // (2 * NULLIF(abs(d.all_cents), 0))) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_country
FROM n JOIN d ON d.billing_country = n.billing_country
