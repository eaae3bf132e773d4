"""Analytics query entry points. Each reads its inputs from the landing directory ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    channels,
    customers,
    merchants,
    network,
    risk,
    sketches,
    trends,
    velocity,
)
from tallyhouse.plans.inputs import (
    load_enriched_payments,
    load_merchants,
    load_payments,
)
from tallyhouse.sources.landing import read_landed
from tallyhouse.sources.warehouse import Warehouse


def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by GMV in each category, with their share of category GMV."""
    payments = load_payments(spark, data_dir)
    return merchants.get_top_merchants_by_category(
        payments, load_merchants(spark, data_dir)
    )


def merchant_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by GMV, with cumulative shares to measure concentration."""
    return merchants.compute_gmv_concentration(load_payments(spark, data_dir))


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV, month-over-month growth and cumulative GMV per merchant."""
    return merchants.compute_monthly_growth(load_payments(spark, data_dir))


def unreliable_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with a significantly higher failure rate than their category peers."""
    payments = load_payments(spark, data_dir)
    return merchants.find_failure_rate_outliers(
        payments, load_merchants(spark, data_dir)
    )


def dormant_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed merchants that have no payments or have been inactive for at least 90 days."""
    return merchants.find_dormant_merchants(
        load_payments(spark, data_dir), load_merchants(spark, data_dir)
    )


def city_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, GMV, refunds and distinct counts by merchant city, category and tier."""
    return merchants.compute_city_rollup(load_enriched_payments(spark, data_dir))


def gmv_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly GMV, refunds and median amount per currency."""
    return trends.aggregate_quarterly_by_currency(load_payments(spark, data_dir))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment volume, flagging spikes against a trailing four-week baseline."""
    return trends.detect_volume_spikes(load_payments(spark, data_dir, through="amount"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling daily, weekly and monthly active customer counts for each date."""
    return trends.count_rolling_active_customers(
        load_payments(spark, data_dir, through="customer_id")
    )


def active_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers and merchants per month."""
    return trends.compute_growth_accounting(
        load_payments(spark, data_dir, through="merchant_id")
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average volume, peak volume and failure rate by weekday and hour."""
    return trends.compute_weekday_hour_profile(load_payments(spark, data_dir))


def customer_spending_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spending percentile and tier."""
    return customers.assign_spending_tiers(load_payments(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and GMV by cohort (month of first successful payment)."""
    return customers.compute_cohort_retention(load_payments(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer overlap and lift between merchant categories."""
    return customers.compute_category_affinity(load_enriched_payments(spark, data_dir))


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer velocity features for each payment, for use in risk checks."""
    return velocity.compute_velocity_features(load_payments(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag failed payments that were successfully retried within 30 minutes, with the retry method."""
    return risk.find_payment_recoveries(load_payments(spark, data_dir))


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments charged again within two minutes under a different transaction id."""
    return risk.detect_double_charges(load_payments(spark, data_dir))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-customer bursts of five or more payments of up to 50, at most five minutes apart."""
    return risk.detect_card_testing(load_payments(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments of more than ten times their merchant's median amount."""
    return risk.detect_amount_outliers(
        load_payments(spark, data_dir, through="transaction_currency")
    )


def channel_performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of success and failure metrics by method, device, amount bucket and peak flag."""
    return channels.compute_performance_cube(
        load_payments(spark, data_dir, through="device_type")
    )


def payment_method_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly payment method mix."""
    return channels.compute_monthly_method_mix(
        load_payments(spark, data_dir, through="payment_method")
    )


def gateway_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-failure hours per payment method."""
    return channels.detect_outages(load_payments(spark, data_dir))


def approx_daily_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts with approximate active customer and merchant counts."""
    return sketches.estimate_daily_actives(
        load_payments(spark, data_dir, through="merchant_id")
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category and period from persisted daily sketches."""
    enriched_payments = load_enriched_payments(spark, data_dir, through="merchant_id")
    daily_sketches = sketches.build_daily_reach_sketches(enriched_payments)
    stored_sketches = Warehouse.in_scratch(spark).replace(
        "gold", "daily_category_reach", daily_sketches
    )
    return sketches.estimate_reach_by_period(stored_sketches)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate percentiles of amount by category, method and currency."""
    enriched_payments = load_enriched_payments(
        spark, data_dir, through="payment_method"
    )
    return sketches.estimate_amount_percentiles(enriched_payments)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 0.5% of raw transaction rows."""
    return sketches.find_heavy_hitter_merchants(
        read_landed(spark, data_dir, "raw_transactions")
    )


def merchant_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs with high customer overlap."""
    return network.compute_customer_overlap(load_payments(spark, data_dir))


def merchant_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants registered under multiple ids with near-identical names."""
    return network.cluster_duplicate_merchants(load_merchants(spark, data_dir))


def merchant_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's PageRank centrality in the customer-merchant graph."""
    return network.compute_merchant_pagerank(load_payments(spark, data_dir))
