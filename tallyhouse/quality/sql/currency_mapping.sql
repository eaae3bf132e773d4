-- Uses: standardized_payments
SELECT
    raw.currency AS raw_value,
    transaction_currency,
    coalesce(transaction_currency IN ('INR', 'USD', 'EUR', 'AED', 'GBP', 'YEN'), false) AS is_known,
    count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
