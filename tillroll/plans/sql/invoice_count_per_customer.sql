-- Invoice rows per customer id, buyer row or not.
SELECT customer_id, COUNT(*) AS number_of_invoices FROM invoice GROUP BY 1
