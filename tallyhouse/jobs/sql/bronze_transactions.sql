-- The bronze transactions, without their run time.
-- Uses: transaction_records, feeds_to_bronze
SELECT * EXCLUDE (line_id, file_name)
FROM transaction_records
WHERE file_name IN (
    SELECT file_name FROM feeds_to_bronze WHERE feed = 'transactions' AND status = 'landed'
)
