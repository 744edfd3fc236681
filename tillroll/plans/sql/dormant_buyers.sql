-- Buyers whose customer id is on no invoice.
SELECT b.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS customer_name, b.country
FROM buyer b
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.customer_id = b.customer_id)
