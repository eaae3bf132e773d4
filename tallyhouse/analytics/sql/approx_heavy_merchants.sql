SELECT merchant_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_transactions
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
QUALIFY approx_rows * 200 >= total_rows
