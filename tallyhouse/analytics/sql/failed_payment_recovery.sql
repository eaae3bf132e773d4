-- Uses: payments
SELECT DISTINCT ON (failure.transaction_id)
    failure.transaction_id,
    failure.payment_method,
    failure.amount,
    retry.amount IS NOT NULL AS is_recovered,
    retry.transaction_id AS recovery_transaction_id,
    retry.payment_method AS recovery_method,
    date_diff('second', failure.transaction_timestamp, retry.transaction_timestamp)
        AS seconds_to_recovery
FROM payments AS failure
LEFT JOIN (FROM payments WHERE is_success) AS retry
    ON retry.customer_id = failure.customer_id
    AND retry.merchant_id = failure.merchant_id
    AND retry.amount = failure.amount
    AND retry.transaction_timestamp > failure.transaction_timestamp
    AND retry.transaction_timestamp <= failure.transaction_timestamp + INTERVAL 1800 SECOND
WHERE failure.is_failed
    AND failure.transaction_timestamp IS NOT NULL
    AND failure.customer_id IS NOT NULL
    AND failure.merchant_id <> 'Unknown Merchant'
ORDER BY retry.transaction_timestamp, retry.transaction_id NULLS LAST
