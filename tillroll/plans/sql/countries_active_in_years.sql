-- Billing countries with invoices in each of the years 2023 and 2024.
SELECT billing_country
FROM invoice
WHERE billing_country IS NOT NULL AND year(invoice_date) IN (2023, 2024)
GROUP BY 1
HAVING COUNT(DISTINCT year(invoice_date)) = 2
