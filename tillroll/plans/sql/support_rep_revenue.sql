-- Per support rep of existing buyers: buyers with invoices, invoices, revenue and its share (2 places).
WITH s AS (
  SELECT b.support_rep_id, COUNT(DISTINCT i.customer_id) AS buyers, COUNT(*) AS number_of_invoices,
         SUM(i.total) AS revenue
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY 1
), t AS (SELECT CAST(SUM(revenue) * 100 AS HUGEINT) AS all_cents FROM s)
SELECT s.support_rep_id, s.buyers, s.number_of_invoices, s.revenue,
       CAST(sign(s.revenue) * ((2 * abs(CAST(s.revenue * 100 AS HUGEINT)) * 10000 + t.all_cents)
            // (2 * NULLIF(t.all_cents, 0))) AS DECIMAL(38, 0)) * 0.01 AS percentage_of_revenue
FROM s CROSS JOIN t
