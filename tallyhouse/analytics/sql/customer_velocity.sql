-- Uses: payments
SELECT
    transaction_id,
    customer_id,
    transaction_timestamp,
    count(*) OVER (timeline RANGE INTERVAL 599 SECOND PRECEDING) AS payments_10m,
    count(*) OVER one_day AS payments_24h,
    count(*) FILTER (is_failed) OVER one_day AS failed_24h,
    (sum(exact_amount) OVER one_day)::DOUBLE AS amount_24h,
    count(DISTINCT merchant_id) OVER one_day AS merchants_24h,
    date_diff(
        'second',
        max(transaction_timestamp) OVER (timeline RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        transaction_timestamp
    ) AS seconds_since_previous
FROM payments
WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW
    timeline AS (PARTITION BY customer_id ORDER BY transaction_timestamp),
    one_day AS (timeline RANGE INTERVAL 86399 SECOND PRECEDING)
