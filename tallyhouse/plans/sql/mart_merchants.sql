-- Uses: enriched_payments
SELECT
    merchant_id, merchant_name, merchant_category, merchant_city, merchant_tier,
    count(transaction_id) AS total_transactions,
    count(*) FILTER (is_success) AS successful_transactions,
    count(*) FILTER (is_failed) AS failed_transactions,
    count(*) FILTER (transaction_status = 'Refunded') AS refunded_transactions,
    successful_transactions / nullif(total_transactions, 0) * 100 AS transaction_success_rate,
    sum(settled)::DOUBLE AS total_gross_merchandise_value,
    sum(refunded)::DOUBLE AS total_refunded_amount,
    sum(exact_amount)::DOUBLE / count(*) AS avg_transaction_value,
    count(DISTINCT customer_id) AS unique_customers,
    first(transaction_hour ORDER BY in_hour DESC, transaction_hour) AS peak_transaction_hour
FROM (
    SELECT *, count(transaction_hour) OVER (PARTITION BY merchant_id, transaction_hour) AS in_hour
    FROM enriched_payments
)
GROUP BY merchant_id, merchant_name, merchant_category, merchant_city, merchant_tier
