-- Carries each debt forward one week at a time.
-- Uses: transactions_upsert
WITH RECURSIVE sales AS (
    SELECT
        merchant_id,
        transaction_currency,
        amount::DECIMAL(18, 4) AS amount,
        transaction_timestamp AS sold_at,
        least(
            if(transaction_status = 'Refunded', coalesce(corrected_at, sold_at), NULL),
            charged_back_at
        ) AS reversed_at
    FROM transactions_upsert
    LEFT JOIN (
        SELECT update_id AS last_update_id, ingested_at AS corrected_at FROM valid_updates
    ) USING (last_update_id)
    LEFT JOIN (
        SELECT transaction_id, make_timestamp(min(epoch_us(decided_at))) AS charged_back_at
        FROM payment_disputes
        WHERE is_upheld
        GROUP BY transaction_id
    ) USING (transaction_id)
    WHERE transaction_status IN ('Success', 'Refunded')
        AND transaction_timestamp IS NOT NULL
        AND merchant_id <> 'Unknown Merchant'
), weeks AS (
    SELECT
        merchant_id,
        transaction_currency,
        date_trunc('week', booked_at)::DATE AS week_start,
        sum(if(is_credit, amount, 0)) AS credits,
        sum(if(is_credit, 0, amount)) AS debits,
        row_number() OVER (
            PARTITION BY merchant_id, transaction_currency ORDER BY week_start
        ) AS step
    FROM (
        SELECT *, sold_at AS booked_at, true AS is_credit FROM sales
        UNION ALL
        SELECT *, greatest(reversed_at, sold_at), false FROM sales WHERE reversed_at IS NOT NULL
    )
    GROUP BY merchant_id, transaction_currency, week_start
), balances AS (
    SELECT *, credits - debits AS balance FROM weeks WHERE step = 1
    UNION ALL
    SELECT weeks.*, weeks.credits - weeks.debits + least(balances.balance, 0)
    FROM balances
    JOIN weeks
        ON weeks.merchant_id = balances.merchant_id
        AND weeks.transaction_currency IS NOT DISTINCT FROM balances.transaction_currency
        AND weeks.step = balances.step + 1
)
SELECT
    merchant_id,
    transaction_currency,
    week_start,
    credits::DOUBLE AS credits,
    debits::DOUBLE AS debits,
    greatest(balance, 0)::DOUBLE AS payout,
    greatest(-balance, 0)::DOUBLE AS debt
FROM balances
