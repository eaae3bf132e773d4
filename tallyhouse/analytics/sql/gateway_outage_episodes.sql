-- Uses: payments
WITH timed AS (
    SELECT *, date_trunc('hour', transaction_timestamp) AS hour_start
    FROM payments
    WHERE transaction_timestamp IS NOT NULL
), bad_hours AS (
    SELECT
        payment_method,
        hour_start,
        hour_start - to_hours(row_number() OVER (PARTITION BY payment_method ORDER BY hour_start))
            AS episode
    FROM timed
    GROUP BY payment_method, hour_start
    HAVING count(*) FILTER (is_failed) >= greatest(3, count(*) / 2)
)
SELECT
    payment_method,
    min(hour_start) AS started_at,
    max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(DISTINCT hour_start)::INT AS bad_hours,
    count(*) AS payments,
    count(*) FILTER (is_failed) AS failed,
    sum(lost)::DOUBLE AS failed_amount,
    count(DISTINCT customer_id) FILTER (is_failed) AS affected_customers
FROM timed
JOIN bad_hours USING (payment_method, hour_start)
GROUP BY payment_method, episode
