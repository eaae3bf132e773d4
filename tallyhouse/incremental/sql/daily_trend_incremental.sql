-- Uses: transactions_upsert
SELECT
    transaction_timestamp::DATE AS transaction_date,
    month(transaction_date)::INT AS transaction_month,
    year(transaction_date)::INT AS transaction_year,
    count(transaction_id) AS daily_transactions,
    sum(if(transaction_status = 'Success', amount, 0)::DECIMAL(18, 4))::DOUBLE AS daily_gmv,
    count(*) FILTER (transaction_status = 'Success') / nullif(daily_transactions, 0) * 100
        AS daily_success_rate,
    sum(amount::DECIMAL(18, 4))::DOUBLE / count(*) AS avg_transaction_value,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT merchant_id) AS unique_merchants,
    count(*) FILTER (
        hour(transaction_timestamp) BETWEEN 6 AND 11
        OR hour(transaction_timestamp) BETWEEN 17 AND 21
    ) AS peak_hour_volume
FROM transactions_upsert
GROUP BY transaction_date
