-- Uses: payments
SELECT
    merchant_id,
    month_start,
    count(*) AS payments,
    count(*) FILTER (is_disputed) AS disputed,
    count(*) FILTER (is_charged_back) AS charged_back,
    count(*) FILTER (is_fraud) AS confirmed_fraud,
    sum(if(is_charged_back, exact_amount, 0))::DOUBLE AS chargeback_amount,
    charged_back / count(*) * 100 AS chargeback_rate
FROM (
    SELECT
        *,
        transaction_id IN (SELECT transaction_id FROM payment_disputes) AS is_disputed,
        transaction_id IN (
            SELECT transaction_id FROM payment_disputes WHERE is_upheld
        ) AS is_charged_back,
        transaction_id IN (
            SELECT transaction_id
            FROM payment_disputes
            WHERE is_upheld AND lower(trim(reason, ' ')) = 'fraud'
        ) AS is_fraud
    FROM payments
    WHERE is_success
)
GROUP BY merchant_id, month_start
