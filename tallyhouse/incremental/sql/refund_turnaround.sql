-- Uses: enriched_payments, valid_updates
SELECT
    merchant_category,
    count(*) AS successful_payments,
    count(refunded_at) AS refunds,
    refunds / successful_payments * 100 AS refund_rate,
    sum(if(refunded_at IS NULL, 0, settled))::DOUBLE AS reversed_gmv,
    avg(epoch(refunded_at - transaction_timestamp)) / 86400 AS avg_days_to_refund,
    max(epoch(refunded_at - transaction_timestamp)) / 86400 AS max_days_to_refund
FROM enriched_payments
LEFT JOIN (
    SELECT transaction_id, arg_max(ingested_at, update_id) AS refunded_at
    FROM valid_updates
    GROUP BY transaction_id
    HAVING arg_max(transaction_status, update_id) = 'Refunded'
) USING (transaction_id)
WHERE is_success
GROUP BY merchant_category
