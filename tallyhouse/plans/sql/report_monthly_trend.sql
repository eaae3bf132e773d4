-- Uses: payments
SELECT month_start, count(transaction_id) AS transactions
FROM payments
GROUP BY month_start
