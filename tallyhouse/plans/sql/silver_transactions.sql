-- The silver fact table, without its run time.
-- Uses: valid_copies
SELECT * EXCLUDE (ingested_at, copy), 'silver' AS layer, ingested_at
FROM valid_copies
WHERE copy = 1
