-- Revenue per month present and the change from the previous month present.
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, SUM(total) AS total_spendings FROM invoice GROUP BY 1)
SELECT month, total_spendings, total_spendings - LAG(total_spendings) OVER (ORDER BY month) AS prev_month_spending_diff
FROM m ORDER BY month
