-- Uses: payments
SELECT
    time_segment,
    count(transaction_id) AS transactions,
    transactions / nullif(sum(transactions) OVER (), 0) * 100 AS share_pct
FROM payments
GROUP BY time_segment
