-- Uses: payments
WITH presence AS (
    SELECT *, min(month_start) OVER (PARTITION BY entity, id) AS first_month
    FROM (
        SELECT 'customer' AS entity, customer_id AS id, month_start FROM payments
        UNION
        SELECT 'merchant', nullif(merchant_id, 'Unknown Merchant'), month_start FROM payments
    )
    WHERE month_start IS NOT NULL
), months AS (
    SELECT
        entity,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM presence
    GROUP BY entity
), moves AS (
    SELECT *
    FROM presence
    FULL JOIN (
        SELECT entity, id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
        FROM presence
    ) USING (entity, id, month_start)
    WHERE id IS NOT NULL
)
SELECT
    entity,
    month_start,
    count(first_month) AS active_count,
    count(*) FILTER (first_month = month_start) AS new_count,
    count(first_month) FILTER (was_active) AS retained_count,
    active_count - new_count - retained_count AS returning_count,
    count(*) FILTER (was_active AND first_month IS NULL) AS lapsed_count
FROM months
LEFT JOIN moves USING (entity, month_start)
GROUP BY entity, month_start
