-- Invoices recorded more than one day after their purchase time.
SELECT invoice_id, invoice_date, recorded_at,
       to_microseconds(epoch_us(recorded_at) - epoch_us(invoice_date)) AS delay
FROM invoice
WHERE epoch_us(recorded_at) - epoch_us(invoice_date) > 86400000000
