-- Uses: report_kpi_cards, report_monthly_trend, report_payment_methods
-- Uses: report_segment_failures, report_top_categories, report_segment_volume
SELECT 'report_kpi_cards' AS report, kpi AS label, kpi_value AS measure, NULL::INT AS position
FROM report_kpi_cards
UNION ALL
SELECT 'report_monthly_trend', strftime(month_start, '%Y-%m-%d'), transactions, NULL
FROM report_monthly_trend
UNION ALL
SELECT 'report_payment_methods', payment_method, transactions, position
FROM report_payment_methods
UNION ALL
SELECT 'report_segment_failures', time_segment, failure_rate_sum, position
FROM report_segment_failures
UNION ALL
SELECT 'report_top_categories', merchant_category, gmv, position
FROM report_top_categories
UNION ALL
SELECT 'report_segment_volume', time_segment, transactions, NULL
FROM report_segment_volume
