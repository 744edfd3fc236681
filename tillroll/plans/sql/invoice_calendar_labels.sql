-- Month and year text, month start and the weekday name padded to 9 characters.
SELECT invoice_id, strftime(invoice_date, '%Y-%m') AS invoice_month, strftime(invoice_date, '%Y') AS invoice_year,
       CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS month_start,
       rpad(dayname(invoice_date), 9, ' ') AS invoice_day
FROM invoice
