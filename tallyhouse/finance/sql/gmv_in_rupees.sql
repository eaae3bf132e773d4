-- Uses: payments
WITH quotes AS (
    SELECT
        * EXCLUDE (currency),
        CASE
            WHEN currency IN ('$', '$ USD', 'USD $') THEN 'USD'
            WHEN currency IN ('€', '€ EUR', 'EUR €') THEN 'EUR'
            WHEN currency IN ('£', '£ GBP', 'GBP £') THEN 'GBP'
            WHEN currency IN ('¥', '¥ YEN', 'YEN ¥', 'JPY') THEN 'YEN'
            ELSE currency
        END AS code
    FROM (SELECT * REPLACE (upper(trim(currency, ' ')) AS currency) FROM exchange_rates)
    WHERE isfinite(inr_per_unit) AND inr_per_unit > 0 AND currency NOT IN ('', 'INR')
), rated AS (
    SELECT DISTINCT ON (transaction_date, transaction_currency)
        totals.*, rate_date, if(transaction_currency = 'INR', 1, inr_per_unit) AS inr_per_unit
    FROM (
        SELECT
            transaction_date,
            transaction_currency,
            count(*) AS payments,
            sum(settled)::DOUBLE AS gmv,
            sum(refunded)::DOUBLE AS refunded_amount
        FROM payments
        GROUP BY ALL
    ) AS totals
    LEFT JOIN quotes ON code = transaction_currency AND rate_date <= transaction_date
    ORDER BY rate_date DESC, rate_id DESC
)
SELECT *, gmv * inr_per_unit AS gmv_inr, refunded_amount * inr_per_unit AS refunded_inr
FROM rated
