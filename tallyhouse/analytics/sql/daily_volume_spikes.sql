-- Uses: payments
WITH days AS (
    SELECT
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
            AS transaction_date
    FROM payments
)
SELECT
    transaction_date,
    count(amount) AS payments,
    if(count(*) OVER earlier = 28, avg(count(amount)) OVER earlier, NULL) AS baseline_mean,
    if(count(*) OVER earlier = 28, stddev_samp(count(amount)) OVER earlier, NULL)
        AS baseline_stddev,
    coalesce(count(amount) > round(baseline_mean + 3 * baseline_stddev, 6), false) AS is_spike
FROM days
LEFT JOIN payments USING (transaction_date)
GROUP BY transaction_date
WINDOW earlier AS (ORDER BY transaction_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
