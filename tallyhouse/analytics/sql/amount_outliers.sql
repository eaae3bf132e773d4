-- Uses: payments
SELECT
    transaction_id, merchant_id, transaction_currency, amount,
    count(*) OVER peers AS group_payments,
    median(amount) OVER peers AS median_amount,
    amount / median_amount AS amount_ratio
FROM payments
WHERE merchant_id <> 'Unknown Merchant'
WINDOW peers AS (PARTITION BY merchant_id, transaction_currency)
QUALIFY group_payments >= 20 AND round(amount_ratio, 6) > 10
