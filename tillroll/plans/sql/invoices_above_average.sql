-- Invoices above the exact mean total; the mean rounded half away from zero to 6 places.
WITH t AS (SELECT CAST(SUM(total) * 100 AS HUGEINT) AS cents, CAST(COUNT(*) AS HUGEINT) AS n FROM invoice)
SELECT i.invoice_id, i.total,
       CAST(sign(t.cents) * ((2 * abs(t.cents) * 10000 + t.n) // (2 * t.n)) AS DECIMAL(38, 0)) * 0.000001 AS mean_total
FROM invoice i CROSS JOIN t
WHERE CAST(i.total * 100 AS HUGEINT) * t.n > t.cents
