-- Store-wide totals, each over its whole table.
SELECT (SELECT COUNT(*) FROM invoice) AS number_of_invoices,
       (SELECT SUM(total) FROM invoice) AS invoice_revenue,
       (SELECT COUNT(*) FROM invoice_line) AS number_of_lines,
       (SELECT SUM(quantity) FROM invoice_line) AS units_sold,
       (SELECT SUM(unit_price * quantity) FROM invoice_line) AS line_revenue,
       (SELECT COUNT(*) FROM track) AS number_of_tracks
