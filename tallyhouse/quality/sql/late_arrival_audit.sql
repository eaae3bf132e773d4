-- Uses: payments
SELECT
    data_source,
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'early'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        WHEN delay <= 604800 THEN 'week'
        ELSE 'later'
    END AS delay_band,
    count(*) AS payments,
    sum(settled)::DOUBLE AS gmv,
    count(*) / sum(count(*)) OVER (PARTITION BY data_source) * 100 AS share_pct,
    floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, epoch(ingested_at) - epoch(transaction_timestamp) AS delay FROM payments)
GROUP BY data_source, delay_band
