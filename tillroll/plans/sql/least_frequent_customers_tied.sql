-- All existing buyers tied for the fewest invoices.
WITH c AS (
  SELECT i.customer_id, coalesce(b.first_name, '') || ' ' || coalesce(b.last_name, '') AS least_frequent_customer,
         COUNT(*) AS number_of_purchases
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  GROUP BY i.customer_id, b.first_name, b.last_name
)
SELECT * FROM c WHERE number_of_purchases = (SELECT MIN(number_of_purchases) FROM c)
