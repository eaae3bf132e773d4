-- Uses: payments
SELECT
    merchant_id,
    sum(settled)::DOUBLE AS gmv,
    row_number() OVER best_first AS position,
    gmv / (sum(sum(settled)) OVER ())::DOUBLE * 100 AS share_pct,
    (sum(sum(settled)) OVER best_first)::DOUBLE / (sum(sum(settled)) OVER ())::DOUBLE * 100
        AS cumulative_share_pct
FROM payments
WHERE is_success AND merchant_id <> 'Unknown Merchant'
GROUP BY merchant_id
WINDOW best_first AS (ORDER BY sum(settled) DESC, merchant_id)
