-- Builds the books anew for every close.
-- Uses: valid_copies, valid_updates
WITH closes AS (
    SELECT unnest(generate_series(min(landed), max(landed), INTERVAL 1 MONTH))::DATE AS close_month
    FROM (SELECT date_trunc('month', ingested_at) AS landed FROM standardized_payments)
), books AS (
    SELECT DISTINCT ON (close_month, transaction_id) *
    FROM (FROM valid_copies UNION ALL BY NAME FROM valid_updates)
    JOIN closes ON ingested_at < close_month + INTERVAL 1 MONTH
    ORDER BY update_id DESC NULLS LAST, copy
), figures AS (
    SELECT
        close_month,
        date_trunc('month', transaction_timestamp)::DATE AS payment_month,
        count(*) AS payments,
        sum(if(transaction_status = 'Success', amount, 0)::DECIMAL(18, 4)) AS gmv
    FROM books
    GROUP BY ALL
), carried AS (
    SELECT
        (close_month + INTERVAL 1 MONTH)::DATE AS close_month,
        payment_month,
        payments AS payments_before,
        gmv AS gmv_before
    FROM figures
    WHERE close_month < (SELECT max(close_month) FROM closes)
)
SELECT
    close_month,
    payment_month,
    coalesce(sum(both_closes.payments), 0)::BIGINT AS payments,
    coalesce(sum(both_closes.gmv), 0)::DOUBLE AS gmv,
    sum(coalesce(both_closes.payments, -payments_before))::BIGINT AS payments_change,
    sum(coalesce(both_closes.gmv, -gmv_before))::DOUBLE AS gmv_change
FROM (FROM figures UNION ALL BY NAME FROM carried) AS both_closes
GROUP BY close_month, payment_month
