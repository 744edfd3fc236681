-- Distinct billing country values as exact text, NULL included.
SELECT DISTINCT billing_country FROM invoice
