-- Uses: payments
WITH months AS (
    SELECT
        merchant_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM payments
    GROUP BY merchant_id
)
SELECT
    merchant_id,
    month_start,
    count(amount) AS payments,
    coalesce(sum(settled), 0)::DOUBLE AS gmv,
    lag(gmv) OVER in_order AS previous_gmv,
    gmv / nullif(previous_gmv, 0) AS growth_ratio,
    (sum(sum(settled)) OVER in_order)::DOUBLE AS cumulative_gmv
FROM months
LEFT JOIN payments USING (merchant_id, month_start)
GROUP BY merchant_id, month_start
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY month_start)
