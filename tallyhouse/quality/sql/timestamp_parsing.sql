-- Uses: standardized_payments
SELECT
    raw.time AS raw_value,
    CASE
        WHEN transaction_timestamp IS NULL THEN 'unparsed'
        WHEN time_shape = '9999-99-99 99:99:99' THEN 'iso'
        WHEN time_shape = '99-99-9999 99:99:99' THEN 'day_first_seconds'
        ELSE 'day_first_minutes'
    END AS time_format,
    transaction_timestamp,
    count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
