-- Uses: enriched_payments
SELECT
    data_source,
    issue,
    count(*) FILTER (applies) AS payments,
    count(*) FILTER (applies) / count(*) * 100 AS share_pct,
    sum(if(applies, settled, 0))::DOUBLE AS gmv
FROM (
    SELECT
        data_source,
        settled,
        customer_id IS NULL AS no_customer,
        merchant_id = 'Unknown Merchant' AS no_merchant,
        merchant_category IN ('Unknown Category', '') AS no_category,
        transaction_timestamp IS NULL AS no_time,
        transaction_timestamp > ingested_at AS time_after_landing,
        coalesce(transaction_currency, '') NOT IN ('INR', 'USD', 'EUR', 'AED', 'GBP', 'YEN')
            AS unknown_currency,
        payment_method = 'Other Method' AS unknown_method,
        device_type = 'Unknown Device' AS unknown_device,
        transaction_status NOT IN ('Success', 'Failed', 'Refunded', 'Pending') AS other_status
    FROM enriched_payments
) UNPIVOT INCLUDE NULLS (applies FOR issue IN (
    no_customer, no_merchant, no_category, no_time, time_after_landing, unknown_currency,
    unknown_method, unknown_device, other_status
))
GROUP BY data_source, issue
