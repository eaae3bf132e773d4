-- Uses: valid_copies
SELECT
    transaction_id,
    count(*) AS copies,
    count(DISTINCT (
        amount, customer_city, customer_id, device_type, merchant_id, payment_method,
        transaction_currency, transaction_status, transaction_timestamp
    )) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [device_type]) > 1, 'device_type', NULL),
        if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
        if(count(DISTINCT [transaction_currency]) > 1, 'transaction_currency', NULL),
        if(count(DISTINCT [transaction_status]) > 1, 'transaction_status', NULL),
        if(count(DISTINCT [transaction_timestamp]) > 1, 'transaction_timestamp', NULL)
    ) AS conflicting_fields,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM valid_copies
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING copies > 1
