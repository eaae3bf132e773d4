-- Uses: merchant_changes
WITH turns AS (
    SELECT
        *,
        if(is_deleted, NULL, [merchant_name, merchant_category, merchant_city, merchant_tier])
            AS state
    FROM merchant_changes
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY merchant_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    merchant_id,
    (count(state) OVER in_order)::INT AS version,
    merchant_name, merchant_category, merchant_city, merchant_tier,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
