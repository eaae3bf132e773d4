-- Uses: mart_payment_behavior
SELECT
    time_segment,
    sum(failure_rate) AS failure_rate_sum,
    sum(failure_rate * transaction_count) / sum(transaction_count) AS failure_rate_weighted,
    row_number() OVER (ORDER BY round(failure_rate_sum, 6) DESC, time_segment)::INT AS position
FROM mart_payment_behavior
GROUP BY time_segment
