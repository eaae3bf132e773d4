-- Uses: payments, silver_merchants
SELECT
    payments.*,
    coalesce(merchant_name, 'Unknown Merchant') AS merchant_name,
    coalesce(merchant_category, 'Unknown Category') AS merchant_category,
    coalesce(merchant_city, 'Unknown City') AS merchant_city,
    coalesce(merchant_tier, 'Unknown Tier') AS merchant_tier
FROM payments
LEFT JOIN silver_merchants USING (merchant_id)
