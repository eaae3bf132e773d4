-- Uses: standardized_payments
SELECT raw.method AS raw_value, payment_method, count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
