-- Uses: payments
SELECT
    transaction_id, customer_id, merchant_id, amount, transaction_timestamp,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    date_diff('second', lag(transaction_timestamp) OVER alike, transaction_timestamp) AS gap_seconds
FROM payments
WHERE is_success
    AND transaction_timestamp IS NOT NULL
    AND customer_id IS NOT NULL
    AND merchant_id <> 'Unknown Merchant'
WINDOW alike AS (
    PARTITION BY customer_id, merchant_id, amount, transaction_currency
    ORDER BY transaction_timestamp, transaction_id NULLS LAST
)
QUALIFY gap_seconds <= 120
