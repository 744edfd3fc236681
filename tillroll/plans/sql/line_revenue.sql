-- Every invoice line with unit price times quantity.
SELECT invoice_id, track_id, unit_price, quantity, unit_price * quantity AS line_revenue FROM invoice_line
