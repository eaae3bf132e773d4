-- Uses: timely_events, silver_merchants
SELECT
    date_trunc('hour', transaction_timestamp) AS hour_start,
    coalesce(merchant_category, 'Unknown Category') AS merchant_category,
    count(*) AS payments,
    sum(settled)::DOUBLE AS gmv
FROM timely_events
LEFT JOIN silver_merchants USING (merchant_id)
GROUP BY ALL
