-- First name, one space, last name; a NULL part reads as empty text.
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name FROM buyer
