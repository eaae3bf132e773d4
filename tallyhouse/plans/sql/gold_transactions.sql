-- The gold table, without its run times.
-- Uses: enriched_payments
SELECT
    transaction_id, customer_id, merchant_id, merchant_name, amount, transaction_currency,
    transaction_timestamp, payment_method, transaction_status, customer_city, device_type,
    merchant_category, merchant_city, merchant_tier, transaction_date, transaction_hour,
    transaction_day_name, transaction_month, transaction_quarter, transaction_year,
    transaction_week_of_year, is_weekend, time_segment, is_peak_hour, amount_bucket,
    data_source, 'gold' AS layer, ingested_at
FROM enriched_payments
