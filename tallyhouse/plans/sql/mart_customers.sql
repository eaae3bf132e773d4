-- Uses: enriched_payments
SELECT
    customer_id,
    count(transaction_id) AS total_transactions,
    sum(settled)::DOUBLE AS total_spend,
    sum(exact_amount)::DOUBLE / count(*) AS avg_transaction_value,
    first(payment_method ORDER BY by_method DESC, payment_method) AS favorite_payment_method,
    first(time_segment ORDER BY by_segment DESC, time_segment) AS favorite_transaction_time_bucket,
    count(*) FILTER (is_weekend) / nullif(total_transactions, 0) * 100 AS weekend_transaction_ratio,
    count(*) FILTER (amount > 50000) AS high_value_transaction_count,
    first(merchant_category ORDER BY by_category DESC, merchant_category)
        AS merchant_category_preference
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY customer_id, payment_method) AS by_method,
        count(*) OVER (PARTITION BY customer_id, time_segment) AS by_segment,
        count(*) OVER (PARTITION BY customer_id, merchant_category) AS by_category
    FROM enriched_payments
)
GROUP BY customer_id
