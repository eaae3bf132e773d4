-- Uses: payments
SELECT
    transaction_date,
    transaction_month,
    transaction_year,
    count(transaction_id) AS daily_transactions,
    sum(settled)::DOUBLE AS daily_gmv,
    count(*) FILTER (is_success) / nullif(daily_transactions, 0) * 100 AS daily_success_rate,
    sum(exact_amount)::DOUBLE / count(*) AS avg_transaction_value,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT merchant_id) AS unique_merchants,
    count(*) FILTER (is_peak_hour) AS peak_hour_volume
FROM payments
GROUP BY transaction_date, transaction_month, transaction_year
