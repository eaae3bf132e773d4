-- Every record of the transaction feed, also of files with malformed lines, without a run time.
-- Uses: feed_lines
SELECT
    line_id,
    file_name,
    record ->> 'transaction_id' AS transaction_id,
    record ->> 'customer_id' AS customer_id,
    record ->> 'merchant_id' AS merchant_id,
    try_cast(record ->> 'amount' AS DOUBLE) AS amount,
    record ->> 'currency' AS currency,
    record ->> 'transaction_timestamp' AS transaction_timestamp,
    record ->> 'payment_method' AS payment_method,
    record ->> 'transaction_status' AS transaction_status,
    record ->> 'city' AS city,
    record ->> 'device_type' AS device_type,
    'github_api' AS data_source,
    'bronze' AS layer
FROM feed_lines
WHERE feed = 'transactions' AND record IS NOT NULL
