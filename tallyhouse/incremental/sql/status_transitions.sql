-- Uses: silver_transactions, valid_updates
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    count(DISTINCT transaction_id) AS transactions,
    sum(amount::DECIMAL(18, 4))::DOUBLE AS total_amount
FROM (
    SELECT
        transaction_id,
        updated.amount,
        updated.transaction_status AS to_status,
        lag(to_status, 1, stored.transaction_status)
            OVER (PARTITION BY transaction_id ORDER BY update_id) AS from_status
    FROM valid_updates AS updated
    LEFT JOIN silver_transactions AS stored USING (transaction_id)
)
GROUP BY from_status, to_status
