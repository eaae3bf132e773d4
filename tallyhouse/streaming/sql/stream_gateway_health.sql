-- Uses: timely_events
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    payment_method,
    count(*) AS payments,
    count(*) FILTER (is_failed) AS failed,
    failed / payments * 100 AS failure_rate,
    failed >= 3 AND failed * 2 >= payments AS is_alert
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, transaction_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM timely_events
)
GROUP BY window_start, payment_method
