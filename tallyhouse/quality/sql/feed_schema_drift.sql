-- Uses: feed_lines
SELECT
    feed,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(DISTINCT file_name) AS files,
    min(file_name) AS first_file,
    if(
        feed = 'transactions',
        field_name IN (
            'transaction_id', 'customer_id', 'merchant_id', 'amount', 'currency',
            'transaction_timestamp', 'payment_method', 'transaction_status', 'city', 'device_type'
        ),
        field_name IN ('merchant_id', 'merchant_name', 'merchant_category', 'city', 'merchant_tier')
    ) AS is_expected
FROM (
    SELECT
        feed,
        file_name,
        unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS kind
    FROM feed_lines
)
GROUP BY ALL
