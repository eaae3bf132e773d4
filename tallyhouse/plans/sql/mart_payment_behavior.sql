-- Uses: payments
SELECT
    payment_method,
    time_segment,
    count(transaction_id) AS transaction_count,
    count(*) FILTER (is_success) / nullif(transaction_count, 0) * 100 AS success_rate,
    count(*) FILTER (is_failed) / nullif(transaction_count, 0) * 100 AS failure_rate,
    sum(exact_amount)::DOUBLE / count(*) AS avg_transaction_amount
FROM payments
GROUP BY payment_method, time_segment
