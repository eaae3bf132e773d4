-- Uses: payments, mart_merchants, mart_customers, mart_payment_behavior, mart_daily_trend
SELECT
    mart_name,
    row_count,
    column_count,
    (SELECT count(transaction_id) FROM payments) AS transactions,
    if(has_gmv, (SELECT coalesce(sum(settled), 0)::DOUBLE FROM payments), NULL) AS gmv
FROM (
    VALUES
        ('merchants_mart', (SELECT count(*) FROM mart_merchants), 15, true),
        ('customers_mart', (SELECT count(*) FROM mart_customers), 9, true),
        ('payment_behavior_mart', (SELECT count(*) FROM mart_payment_behavior), 6, false),
        ('transaction_trend_mart', (SELECT count(*) FROM mart_daily_trend), 10, true),
        ('executive_kpi_mart', 1, 8, true)
) AS marts(mart_name, row_count, column_count, has_gmv)
