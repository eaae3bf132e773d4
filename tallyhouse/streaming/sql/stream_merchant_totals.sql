-- Uses: transactions_upsert
SELECT
    merchant_id,
    count(*) AS payments,
    sum(if(transaction_status = 'Success', amount, 0)::DECIMAL(18, 4))::DOUBLE AS gmv,
    sum(if(transaction_status = 'Refunded', amount, 0)::DECIMAL(18, 4))::DOUBLE AS refunded_amount,
    sum(if(transaction_status = 'Pending', amount, 0)::DECIMAL(18, 4))::DOUBLE AS pending_amount
FROM transactions_upsert
GROUP BY merchant_id
