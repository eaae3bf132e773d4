-- Uses: payments
WITH audiences AS (
    SELECT merchant_id, customer_id, count(*) OVER (PARTITION BY merchant_id) AS size
    FROM payments
    WHERE is_success AND customer_id IS NOT NULL AND merchant_id <> 'Unknown Merchant'
    GROUP BY merchant_id, customer_id
    QUALIFY size >= 10
)
SELECT
    a.merchant_id AS merchant_a,
    b.merchant_id AS merchant_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.customer_id = b.customer_id AND a.merchant_id < b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.size, b.size
HAVING similarity >= 0.3
