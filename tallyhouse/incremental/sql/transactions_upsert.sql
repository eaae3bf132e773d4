-- Uses: silver_transactions, valid_updates
SELECT DISTINCT ON (transaction_id)
    * EXCLUDE (data_source, layer, ingested_at, update_id), update_id AS last_update_id
FROM (FROM silver_transactions UNION ALL BY NAME FROM valid_updates)
ORDER BY update_id DESC NULLS LAST
