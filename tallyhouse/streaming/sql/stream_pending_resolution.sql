-- Uses: valid_copies, valid_updates
SELECT DISTINCT ON (pending.transaction_id)
    pending.transaction_id,
    pending_since,
    coalesce(transaction_status, 'Unresolved') AS outcome,
    update_id,
    ingested_at AS resolved_at
FROM (
    SELECT transaction_id, min(ingested_at) AS pending_since
    FROM valid_copies
    WHERE transaction_status = 'Pending' AND transaction_id IS NOT NULL
    GROUP BY transaction_id
) AS pending
LEFT JOIN (FROM valid_updates WHERE transaction_status IN ('Success', 'Failed')) AS settlement
    ON settlement.transaction_id = pending.transaction_id
    AND ingested_at BETWEEN pending_since AND pending_since + INTERVAL 48 HOUR
ORDER BY ingested_at, update_id
