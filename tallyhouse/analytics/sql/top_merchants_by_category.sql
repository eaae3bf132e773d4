-- Uses: enriched_payments
SELECT
    merchant_category,
    row_number() OVER (PARTITION BY merchant_category ORDER BY sum(settled) DESC, merchant_id)::INT
        AS position,
    merchant_id,
    merchant_name,
    sum(settled)::DOUBLE AS gmv,
    gmv / nullif(sum(sum(settled)) OVER (PARTITION BY merchant_category), 0)::DOUBLE * 100
        AS category_share_pct
FROM enriched_payments
WHERE merchant_id <> 'Unknown Merchant'
GROUP BY merchant_category, merchant_id, merchant_name
QUALIFY position <= 10
