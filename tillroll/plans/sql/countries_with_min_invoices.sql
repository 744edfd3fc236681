-- Billing countries (NULL as its own group) with at least 100 invoices.
SELECT billing_country, COUNT(*) AS number_of_invoices FROM invoice GROUP BY 1 HAVING COUNT(*) >= 100
