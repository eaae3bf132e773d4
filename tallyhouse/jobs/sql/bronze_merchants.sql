-- The bronze merchants, without their run time.
-- Uses: feed_lines, feeds_to_bronze
SELECT
    record ->> 'merchant_id' AS merchant_id,
    record ->> 'merchant_name' AS merchant_name,
    record ->> 'merchant_category' AS merchant_category,
    record ->> 'city' AS city,
    record ->> 'merchant_tier' AS merchant_tier,
    'github_api' AS data_source,
    'bronze' AS layer
FROM feed_lines
JOIN feeds_to_bronze USING (feed, file_name)
WHERE feed = 'merchants' AND status = 'landed' AND record IS NOT NULL
