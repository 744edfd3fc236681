WITH marked AS (SELECT strftime(invoice_date, '%Y-%m') AS month, total, recorded_at < TIMESTAMP '2025-07-01' AS known FROM invoice)
SELECT month, SUM(total) AS total_spendings, COUNT(*) AS number_of_invoices,
       COALESCE(SUM(total) FILTER (known), 0) AS previous_spendings, COUNT(*) FILTER (known) AS previous_invoices, bool_or(NOT known) AS refreshed
FROM marked GROUP BY month
