SELECT strftime(i.invoice_date, '%Y') AS sales_year, i.billing_country, g.name AS genre_name,
       grouping(strftime(i.invoice_date, '%Y')) = 1 AS all_years, grouping(i.billing_country) = 1 AS all_countries,
       grouping(g.name) = 1 AS all_genres, count(*) AS number_of_lines, sum(l.quantity) AS units_sold,
       sum(l.unit_price * l.quantity) AS line_revenue, count(DISTINCT l.invoice_id) AS invoices,
       count(DISTINCT i.customer_id) AS customers
FROM invoice_line l
JOIN invoice i USING (invoice_id)
LEFT JOIN track t USING (track_id)
LEFT JOIN genre g USING (genre_id)
GROUP BY CUBE (strftime(i.invoice_date, '%Y'), i.billing_country, g.name)
