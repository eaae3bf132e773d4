-- The silver dimension, without its run time.
SELECT
    merchant_id,
    coalesce(trim(merchant_name, ' '), 'Unknown Merchant') AS merchant_name,
    coalesce(merchant_category, 'Unknown Category') AS merchant_category,
    coalesce(city, 'Unknown City') AS merchant_city,
    coalesce(merchant_tier, 'Unknown Tier') AS merchant_tier,
    lower(trim(data_source, ' ')) AS data_source,
    'silver' AS layer,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM (
    SELECT
        merchant_id, merchant_name, data_source, ingested_at,
        array_to_string(list_transform(
            string_split(trim(COLUMNS(['merchant_category', 'city', 'merchant_tier']), ' '), ' '),
            lambda word: upper(word[1]) || lower(word[2:])
        ), ' ')
    FROM (
        SELECT DISTINCT ON (merchant_id) *
        FROM raw_merchants
        WHERE merchant_id IS NOT NULL
        ORDER BY merchant_name, merchant_category, city, merchant_tier, data_source, ingested_at
    )
)
