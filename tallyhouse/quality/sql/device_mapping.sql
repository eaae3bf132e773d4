-- Uses: standardized_payments
SELECT raw.device AS raw_value, device_type, count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
