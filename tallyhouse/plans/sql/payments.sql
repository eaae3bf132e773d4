-- Silver transactions with their features, and with exact amounts by status for adding up.
-- Uses: silver_transactions
SELECT
    *,
    transaction_timestamp::DATE AS transaction_date,
    hour(transaction_timestamp)::INT AS transaction_hour,
    dayname(transaction_timestamp) AS transaction_day_name,
    month(transaction_timestamp)::INT AS transaction_month,
    quarter(transaction_timestamp)::INT AS transaction_quarter,
    year(transaction_timestamp)::INT AS transaction_year,
    weekofyear(transaction_timestamp)::INT AS transaction_week_of_year,
    isodow(transaction_timestamp) >= 6 AS is_weekend,
    CASE
        WHEN transaction_hour BETWEEN 6 AND 11 THEN 'Morning'
        WHEN transaction_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN transaction_hour BETWEEN 17 AND 21 THEN 'Evening'
        ELSE 'Night'
    END AS time_segment,
    time_segment IN ('Morning', 'Evening') AS is_peak_hour,
    CASE
        WHEN amount <= 500 THEN 'Micro (0-500)'
        WHEN amount <= 5000 THEN 'Small (501-5000)'
        WHEN amount <= 20000 THEN 'Medium (5001-20000)'
        WHEN amount <= 50000 THEN 'Large (20001-50000)'
        ELSE 'High Value (50001-100000)'
    END AS amount_bucket,
    date_trunc('month', transaction_timestamp)::DATE AS month_start,
    transaction_status = 'Success' AS is_success,
    transaction_status = 'Failed' AS is_failed,
    amount::DECIMAL(18, 4) AS exact_amount,
    if(is_success, exact_amount, 0) AS settled,
    if(is_failed, exact_amount, 0) AS lost,
    if(transaction_status = 'Refunded', exact_amount, 0) AS refunded
FROM silver_transactions
