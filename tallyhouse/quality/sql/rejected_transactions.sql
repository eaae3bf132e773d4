-- Uses: standardized_payments, valid_copies
SELECT
    transaction_id, customer_id, nullif(amount, 'NaN'::DOUBLE) AS amount, data_source, ingested_at,
    CASE
        WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
        WHEN amount <= 0 THEN 'non_positive_amount'
        ELSE 'above_limit'
    END AS reason
FROM standardized_payments
WHERE update_id IS NULL AND (amount > 0 AND amount <= 100000) IS NOT TRUE
UNION ALL
SELECT transaction_id, customer_id, amount, data_source, ingested_at, 'duplicate'
FROM valid_copies
WHERE copy > 1
