-- Uses: payments
SELECT
    transaction_year, transaction_quarter, transaction_currency,
    count(*) AS payments,
    sum(settled)::DOUBLE AS gmv,
    sum(refunded)::DOUBLE AS refunded_amount,
    median(amount) AS median_amount
FROM payments
GROUP BY ALL
