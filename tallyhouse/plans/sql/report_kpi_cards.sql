-- Uses: mart_executive_kpis
SELECT
    unnest([
        'total_transactions', 'total_gmv', 'overall_success_rate', 'active_customers',
        'active_merchants'
    ]) AS kpi,
    unnest([
        total_transactions, total_gmv, overall_success_rate, active_customers, active_merchants
    ]) AS kpi_value
FROM mart_executive_kpis
