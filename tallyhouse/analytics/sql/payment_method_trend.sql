-- Uses: payments
SELECT
    month_start,
    count(*) AS payments,
    count(*) FILTER (payment_method = 'UPI') / count(*) * 100 AS upi_pct,
    count(*) FILTER (payment_method = 'Credit Card') / count(*) * 100 AS credit_card_pct,
    count(*) FILTER (payment_method = 'Debit Card') / count(*) * 100 AS debit_card_pct,
    count(*) FILTER (payment_method = 'E-Wallet') / count(*) * 100 AS e_wallet_pct,
    count(*) FILTER (payment_method = 'Net Banking') / count(*) * 100 AS net_banking_pct,
    count(*) FILTER (payment_method = 'Other Method') / count(*) * 100 AS other_pct
FROM payments
WHERE month_start IS NOT NULL
GROUP BY month_start
