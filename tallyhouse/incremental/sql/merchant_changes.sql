-- The starting merchants, with a null changed_at, and the update that counts at each later time.
-- Uses: silver_merchants
SELECT DISTINCT ON (merchant_id, changed_at)
    merchant_id,
    coalesce(trim(merchant_name, ' '), 'Unknown Merchant') AS merchant_name,
    coalesce(merchant_category, 'Unknown Category') AS merchant_category,
    coalesce(city, 'Unknown City') AS merchant_city,
    coalesce(merchant_tier, 'Unknown Tier') AS merchant_tier,
    make_timestamp(epoch_us(changed_at)) AS changed_at,
    is_deleted
FROM (
    SELECT
        merchant_id,
        merchant_name,
        array_to_string(list_transform(
            string_split(trim(COLUMNS(['merchant_category', 'city', 'merchant_tier']), ' '), ' '),
            lambda word: upper(word[1]) || lower(word[2:])
        ), ' '),
        changed_at, update_id, is_deleted
    FROM merchant_updates
    WHERE merchant_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, merchant_city AS city, false AS is_deleted FROM silver_merchants
)
ORDER BY update_id DESC
