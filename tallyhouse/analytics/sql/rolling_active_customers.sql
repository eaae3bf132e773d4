-- Uses: payments
WITH visits AS (
    SELECT DISTINCT customer_id, transaction_date AS visited_on
    FROM payments
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), days AS (
    SELECT
        unnest(generate_series(min(visited_on), max(visited_on), INTERVAL 1 DAY))::DATE
            AS transaction_date
    FROM visits
)
SELECT
    transaction_date,
    count(DISTINCT customer_id) FILTER (visited_on = transaction_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (visited_on > transaction_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    active_1d / nullif(active_30d, 0) * 100 AS stickiness_pct
FROM days
LEFT JOIN visits ON visited_on BETWEEN transaction_date - 29 AND transaction_date
GROUP BY transaction_date
