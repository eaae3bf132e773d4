-- Uses: payments
WITH gaps AS (
    SELECT *, transaction_timestamp - lag(transaction_timestamp) OVER in_order AS gap
    FROM payments
    WHERE amount <= 50 AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER in_order AS burst
    FROM gaps
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_timestamp)
)
SELECT
    customer_id,
    min(transaction_timestamp) AS first_payment_at,
    max(transaction_timestamp) AS last_payment_at,
    count(*) AS payments,
    count(*) FILTER (is_failed) AS failed,
    sum(settled)::DOUBLE AS spend
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 5
