-- Each cleaned update that names a transaction and has a valid amount, once.
-- Uses: standardized_payments
SELECT DISTINCT * EXCLUDE (time_shape, raw)
FROM standardized_payments
WHERE update_id IS NOT NULL AND transaction_id IS NOT NULL AND amount > 0 AND amount <= 100000
