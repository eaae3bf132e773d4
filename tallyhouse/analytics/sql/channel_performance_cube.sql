-- Uses: payments
SELECT
    payment_method, device_type, amount_bucket, is_peak_hour,
    count(*) AS payments,
    count(*) FILTER (is_success) / count(*) * 100 AS success_rate,
    count(*) FILTER (is_failed) / count(*) * 100 AS failure_rate,
    sum(settled)::DOUBLE AS gmv,
    sum(lost)::DOUBLE AS failed_amount
FROM payments
GROUP BY CUBE (payment_method, device_type, amount_bucket, is_peak_hour)
HAVING count(*) > 0
