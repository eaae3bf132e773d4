-- The streamed bronze table, without its times of landing.
-- Uses: transaction_records
SELECT * FROM transaction_records
