-- Uses: payments, silver_merchants
SELECT
    merchant_id,
    count(*) AS payments,
    sum(settled)::DOUBLE AS gmv,
    min(transaction_timestamp) AS first_payment_at,
    max(transaction_timestamp) AS last_payment_at,
    (
        SELECT min(listed.merchant_id)
        FROM silver_merchants AS listed
        WHERE upper(trim(listed.merchant_id, ' ')) = upper(trim(paid.merchant_id, ' '))
    ) AS suggested_merchant_id
FROM payments AS paid
WHERE merchant_id NOT IN (SELECT merchant_id FROM silver_merchants)
GROUP BY merchant_id
