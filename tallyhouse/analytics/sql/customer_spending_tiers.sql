-- Uses: payments
SELECT
    customer_id,
    sum(settled)::DOUBLE AS total_spend,
    (100 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS spend_percentile,
    ['Low', 'Medium', 'High', 'Top'][spend_percentile // 25 + 1] AS spending_tier
FROM payments
WHERE customer_id IS NOT NULL
GROUP BY customer_id
