-- Uses: merchant_changes
SELECT * EXCLUDE (is_deleted)
FROM merchant_changes
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY changed_at DESC NULLS LAST) = 1
    AND NOT is_deleted
