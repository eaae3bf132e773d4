-- Uses: enriched_payments
WITH shoppers AS (
    SELECT customer_id, merchant_category, count(*) OVER (PARTITION BY merchant_category) AS reach
    FROM enriched_payments
    WHERE is_success
        AND customer_id IS NOT NULL
        AND merchant_category NOT IN ('Unknown Category', '')
    GROUP BY customer_id, merchant_category
)
SELECT
    a.merchant_category AS category_a,
    b.merchant_category AS category_b,
    a.reach AS customers_a,
    b.reach AS customers_b,
    count(*) AS shared_customers,
    count(*) * (SELECT count(DISTINCT customer_id) FROM shoppers) / (a.reach * b.reach) AS lift
FROM shoppers AS a
JOIN shoppers AS b ON a.customer_id = b.customer_id AND a.merchant_category < b.merchant_category
GROUP BY a.merchant_category, b.merchant_category, a.reach, b.reach
