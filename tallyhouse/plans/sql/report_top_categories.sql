-- Uses: enriched_payments
SELECT
    merchant_category,
    sum(settled)::DOUBLE AS gmv,
    row_number() OVER (ORDER BY gmv DESC, merchant_category)::INT AS position
FROM enriched_payments
GROUP BY merchant_category
