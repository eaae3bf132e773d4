SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_count,
    max(length(value))::INT AS max_length
FROM (
    SELECT 'raw_transactions' AS table_name, column_name, value
    FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transaction_id, customer_id, merchant_id, currency, transaction_timestamp, payment_method,
        transaction_status, city, device_type
    ))
    UNION ALL
    SELECT 'raw_merchants', column_name, value
    FROM raw_merchants UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        merchant_id, merchant_name, merchant_category, city, merchant_tier
    ))
)
GROUP BY table_name, column_name
UNION ALL
SELECT
    'raw_transactions',
    'amount',
    count(*),
    count(*) FILTER (amount IS NULL OR isnan(amount)),
    count(DISTINCT amount) FILTER (NOT isnan(amount)),
    NULL, NULL, NULL
FROM raw_transactions
