-- Uses: standardized_payments
SELECT raw.status AS raw_value, transaction_status, count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
