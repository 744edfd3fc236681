-- Invoices billed to 'USA' or 'Canada', compared as exact text.
SELECT invoice_id, billing_country, total FROM invoice WHERE billing_country IN ('USA', 'Canada')
