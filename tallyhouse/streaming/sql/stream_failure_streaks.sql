-- Uses: timely_events
SELECT
    customer_id,
    min(transaction_timestamp) AS first_failed_at,
    max(transaction_timestamp) AS last_failed_at,
    count(*) AS failures,
    sum(exact_amount)::DOUBLE AS failed_amount,
    breaks_so_far = breaks AS is_ongoing
FROM (
    SELECT
        *,
        count(*) FILTER (NOT is_failed) OVER (PARTITION BY customer_id) AS breaks,
        count(*) FILTER (NOT is_failed) OVER (
            PARTITION BY customer_id ORDER BY transaction_timestamp, is_failed DESC
        ) AS breaks_so_far
    FROM timely_events
    WHERE customer_id IS NOT NULL
)
WHERE is_failed
GROUP BY customer_id, breaks_so_far, breaks
HAVING failures >= 3
