-- Uses: payments
WITH weekdays AS (
    SELECT dayname(day) AS transaction_day_name, count(*) AS dates
    FROM (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
        FROM payments
    ) AS calendar(day)
    GROUP BY ALL
)
SELECT
    transaction_day_name,
    transaction_hour,
    count(*) AS payments,
    count(*) FILTER (is_failed) / count(*) * 100 AS failure_rate,
    sum(settled)::DOUBLE AS gmv,
    count(*) / dates AS avg_payments,
    max(in_hour) AS peak_payments,
    first(transaction_date ORDER BY in_hour DESC, transaction_date) AS peak_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY transaction_date, transaction_hour) AS in_hour
    FROM payments
)
JOIN weekdays USING (transaction_day_name)
GROUP BY transaction_day_name, transaction_hour, dates
