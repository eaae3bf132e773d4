-- The distinct valid payments that landed within 24 hours of their time.
-- Uses: valid_copies
SELECT DISTINCT
    * EXCLUDE (data_source, ingested_at, copy),
    transaction_status = 'Failed' AS is_failed,
    amount::DECIMAL(18, 4) AS exact_amount,
    if(transaction_status = 'Success', exact_amount, 0) AS settled
FROM valid_copies
WHERE ingested_at BETWEEN transaction_timestamp AND transaction_timestamp + INTERVAL 24 HOUR
