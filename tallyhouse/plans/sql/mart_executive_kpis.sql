-- Uses: payments
SELECT
    count(transaction_id) AS total_transactions,
    sum(settled)::DOUBLE AS total_gmv,
    count(*) FILTER (is_success) / nullif(total_transactions, 0) * 100 AS overall_success_rate,
    sum(exact_amount)::DOUBLE / count(*) AS avg_transaction_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT merchant_id) AS active_merchants,
    first(payment_method ORDER BY by_method DESC, payment_method) AS top_payment_method,
    first(transaction_hour ORDER BY in_hour DESC, transaction_hour) AS peak_transaction_hour
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY payment_method) AS by_method,
        count(transaction_hour) OVER (PARTITION BY transaction_hour) AS in_hour
    FROM payments
)
