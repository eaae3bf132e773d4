"""Mart and dashboard report queries, computed from the landing directory ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import marts, reports
from tallyhouse.plans.inputs import (
    load_enriched_payments,
    load_merchants,
    load_payments,
)
from tallyhouse.rules import DEFAULT_RULES


def mart_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, success rate, GMV, refunds, unique customers and peak hour per merchant."""
    return marts.merchant_performance_from_payments(
        load_payments(spark, data_dir), load_merchants(spark, data_dir)
    )


def mart_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, preferences, weekend share and high-value payment count per customer."""
    return marts.customer_behavior(
        load_enriched_payments(spark, data_dir), DEFAULT_RULES
    )


def mart_payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, success and failure rates and average amount by method and time segment."""
    return marts.payment_behavior(load_payments(spark, data_dir))


def mart_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, GMV, success rate and active customer and merchant counts."""
    return marts.daily_trend(load_payments(spark, data_dir))


def mart_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of KPIs for the whole payment network."""
    return marts.executive_kpis(load_payments(spark, data_dir), DEFAULT_RULES)


def report_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five headline KPIs."""
    return reports.kpi_cards(mart_executive_kpis(spark, data_dir))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count per calendar month."""
    payments = load_payments(spark, data_dir, through="amount")
    return reports.monthly_trend(marts.daily_volumes(payments))


def report_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by transaction count."""
    return reports.payment_methods(mart_payment_behavior(spark, data_dir))


def report_segment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed and volume-weighted failure rates per time segment."""
    return reports.segment_failures(mart_payment_behavior(spark, data_dir))


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by GMV."""
    return reports.top_categories(mart_merchants(spark, data_dir))


def report_segment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and share per time segment."""
    return reports.segment_volume(mart_payment_behavior(spark, data_dir))
