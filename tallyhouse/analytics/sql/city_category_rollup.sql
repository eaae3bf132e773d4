-- Uses: enriched_payments
SELECT
    (3 - bit_count(grouping(merchant_city, merchant_category, merchant_tier)))::INT AS depth,
    merchant_city, merchant_category, merchant_tier,
    count(*) AS payments,
    sum(settled)::DOUBLE AS gmv,
    sum(refunded)::DOUBLE AS refunded_amount,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT merchant_id) AS unique_merchants
FROM enriched_payments
GROUP BY ROLLUP (merchant_city, merchant_category, merchant_tier)
HAVING count(*) > 0
