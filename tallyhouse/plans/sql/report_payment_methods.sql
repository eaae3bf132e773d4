-- Uses: payments
SELECT
    payment_method,
    count(transaction_id) AS transactions,
    row_number() OVER (ORDER BY transactions DESC, payment_method)::INT AS position
FROM payments
GROUP BY payment_method
