-- Uses: standardized_payments, valid_copies, silver_merchants
SELECT
    ingested_at::DATE AS load_date,
    data_source,
    count(*) AS rows_landed,
    count(*) FILTER (copy IS NULL) AS invalid_rows,
    count(*) FILTER (copy > 1) AS duplicate_rows,
    count(*) FILTER (copy = 1) AS kept_rows,
    sum(if(copy = 1, amount, 0)::DECIMAL(18, 4))::DOUBLE AS kept_amount,
    sum(if(copy > 1, amount, 0)::DECIMAL(18, 4))::DOUBLE AS duplicate_amount,
    count(*) FILTER (copy = 1 AND transaction_timestamp IS NULL) AS untimed_rows,
    count(*) FILTER (copy = 1 AND merchant_id NOT IN (SELECT merchant_id FROM silver_merchants))
        AS unmatched_rows
FROM (
    FROM valid_copies
    UNION ALL BY NAME
    FROM standardized_payments
    WHERE update_id IS NULL AND (amount > 0 AND amount <= 100000) IS NOT TRUE
)
GROUP BY load_date, data_source
