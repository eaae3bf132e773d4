-- Uses: payments
WITH purchases AS (
    SELECT
        customer_id,
        settled,
        month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, month_start) AS months_since,
        date_diff('month', cohort_month, max(month_start) OVER ()) AS months_observed
    FROM payments
    WHERE is_success AND customer_id IS NOT NULL AND month_start IS NOT NULL
), cells AS (
    SELECT
        cohort_month,
        unnest(generate_series(0, max(months_observed)))::INT AS months_since,
        count(DISTINCT customer_id) AS cohort_size
    FROM purchases
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size * 100 AS retention_pct,
    coalesce(sum(settled), 0)::DOUBLE AS gmv
FROM cells
LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
