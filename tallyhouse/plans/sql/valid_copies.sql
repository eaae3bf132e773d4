-- Landed payments with a valid amount. Copy 1 of each id is the one that is kept.
-- Uses: standardized_payments
SELECT
    * EXCLUDE (update_id, time_shape, raw),
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY
            transaction_timestamp NULLS LAST, amount, customer_id NULLS LAST, merchant_id,
            transaction_currency NULLS LAST, payment_method, transaction_status, customer_city,
            device_type, data_source, ingested_at
    ) AS copy
FROM standardized_payments
WHERE update_id IS NULL AND amount > 0 AND amount <= 100000
