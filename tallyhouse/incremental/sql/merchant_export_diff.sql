-- Uses: silver_merchants, bronze_merchants
WITH exported AS (
    SELECT
        merchant_id,
        coalesce(trim(merchant_name, ' '), 'Unknown Merchant') AS new_name,
        coalesce(merchant_category, 'Unknown Category') AS new_category,
        coalesce(city, 'Unknown City') AS new_city,
        coalesce(merchant_tier, 'Unknown Tier') AS new_tier
    FROM (
        SELECT
            merchant_id,
            merchant_name,
            array_to_string(list_transform(
                string_split(trim(COLUMNS('category|city|tier'), ' '), ' '),
                lambda word: upper(word[1]) || lower(word[2:])
            ), ' ')
        FROM (
            SELECT DISTINCT ON (merchant_id) *
            FROM bronze_merchants
            WHERE merchant_id IS NOT NULL
            ORDER BY merchant_name, merchant_category, city, merchant_tier
        )
    )
)
SELECT
    merchant_id,
    CASE
        WHEN merchant_name IS NULL THEN 'added'
        WHEN new_name IS NULL THEN 'missing'
        ELSE 'changed'
    END AS change_type,
    nullif(concat_ws(
        ',',
        if(merchant_name <> new_name, 'merchant_name', NULL),
        if(merchant_category <> new_category, 'merchant_category', NULL),
        if(merchant_city <> new_city, 'merchant_city', NULL),
        if(merchant_tier <> new_tier, 'merchant_tier', NULL)
    ), '') AS changed_fields,
    merchant_name AS old_name, new_name,
    merchant_category AS old_category, new_category,
    merchant_city AS old_city, new_city,
    merchant_tier AS old_tier, new_tier
FROM silver_merchants
FULL JOIN exported USING (merchant_id)
WHERE change_type <> 'changed' OR changed_fields IS NOT NULL
