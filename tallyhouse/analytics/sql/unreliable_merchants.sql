-- Uses: enriched_payments
WITH counts AS (
    SELECT
        merchant_id,
        merchant_category,
        count(*) AS n,
        count(*) FILTER (is_failed) AS f,
        (sum(f) OVER peers - f) / nullif(sum(n) OVER peers - n, 0) AS p
    FROM enriched_payments
    WHERE merchant_id <> 'Unknown Merchant'
    GROUP BY merchant_id, merchant_category
    WINDOW peers AS (PARTITION BY merchant_category)
)
SELECT
    merchant_id,
    merchant_category,
    n AS payments,
    f AS failed,
    f / n * 100 AS failure_rate,
    p * 100 AS peer_failure_rate,
    (f - n * p) / sqrt(n * p * (1 - p)) AS z_score
FROM counts
WHERE n >= 30 AND p > 0 AND p < 1 AND round(z_score, 6) >= 3
