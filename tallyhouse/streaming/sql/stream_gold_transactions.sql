-- Uses: gold_transactions
SELECT * EXCLUDE (data_source, layer, ingested_at) FROM gold_transactions
