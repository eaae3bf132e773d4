-- Uses: valid_copies, silver_merchants
SELECT
    *,
    invalid_rows + duplicate_rows AS rows_removed,
    rows_read - rows_removed AS rows_written
FROM (
    SELECT
        'transactions' AS table_name,
        count(*) AS rows_read,
        count(*) - (SELECT count(*) FROM valid_copies) AS invalid_rows,
        (SELECT count(*) FROM valid_copies WHERE copy > 1) AS duplicate_rows
    FROM raw_transactions
    UNION ALL
    SELECT
        'merchants',
        count(*),
        least(count(*) - count(merchant_id), 1) AS null_ids,
        count(*) - count(DISTINCT merchant_id) - null_ids
    FROM raw_merchants
)
