-- Uses: payments, silver_merchants
SELECT *
FROM (
    SELECT
        merchant_id,
        merchant_name,
        merchant_tier,
        if(count(amount) = 0, 'never_active', 'dormant') AS state,
        count(amount) AS payments,
        coalesce(sum(settled), 0)::DOUBLE AS gmv,
        max(transaction_date) AS last_payment_date,
        ((SELECT max(transaction_date) FROM payments) - last_payment_date)::INT AS idle_days
    FROM silver_merchants
    LEFT JOIN payments USING (merchant_id)
    GROUP BY merchant_id, merchant_name, merchant_tier
)
WHERE idle_days IS NULL OR idle_days >= 90
