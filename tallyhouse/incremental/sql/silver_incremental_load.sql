-- Uses: valid_copies
SELECT DISTINCT ON (transaction_id) * EXCLUDE (data_source, copy)
FROM valid_copies
ORDER BY ingested_at, copy
