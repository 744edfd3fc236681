-- The existing buyer with the fewest invoices, lowest id first among ties.
SELECT i.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS least_frequent_customer,
       COUNT(*) AS number_of_purchases
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
GROUP BY i.customer_id, b.first_name, b.last_name
ORDER BY number_of_purchases, i.customer_id LIMIT 1
