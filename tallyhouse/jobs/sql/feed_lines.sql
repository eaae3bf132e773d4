-- The lines of both feeds. `record` is the object on a line, if it holds one.
SELECT
    *,
    regexp_full_match(line_text, '[ \t\r\n]*') AS is_blank,
    CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN line_text END AS record,
    record IS NULL AND NOT is_blank AS is_malformed
FROM (
    SELECT 'transactions' AS feed, * FROM transaction_feed_lines
    UNION ALL
    SELECT 'merchants', * FROM merchant_feed_lines
)
