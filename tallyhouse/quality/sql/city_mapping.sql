-- Uses: standardized_payments
SELECT raw.city AS raw_value, customer_city, count(*) AS row_count
FROM standardized_payments
WHERE update_id IS NULL
GROUP BY ALL
