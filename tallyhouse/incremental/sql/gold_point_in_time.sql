-- Uses: silver_transactions, merchant_history
SELECT
    transaction_id,
    paid.merchant_id,
    transaction_timestamp,
    amount,
    version AS merchant_version,
    coalesce(merchant_name, 'Unknown Merchant') AS merchant_name,
    coalesce(merchant_category, 'Unknown Category') AS merchant_category,
    coalesce(merchant_city, 'Unknown City') AS merchant_city,
    coalesce(merchant_tier, 'Unknown Tier') AS merchant_tier
FROM silver_transactions AS paid
LEFT JOIN merchant_history AS listed
    ON paid.merchant_id = listed.merchant_id
    AND transaction_timestamp >= coalesce(valid_from, '-infinity')
    AND transaction_timestamp < coalesce(valid_to, 'infinity')
