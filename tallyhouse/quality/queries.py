"""Data quality report queries, computed from the landing directory ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from tallyhouse.operators.shaping import union_all
from tallyhouse.plans.inputs import (
    load_enriched_payments,
    load_merchants,
    load_payments,
)
from tallyhouse.plans.silver import clean_transactions
from tallyhouse.quality import audits, feed_lines, rejects, spellings
from tallyhouse.quality.profile import profile_columns
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.landing import read_landed, read_landed_lines
from tallyhouse.sources.warehouse import Warehouse


def currency_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw currency to its standard code and flag whether it is recognized."""
    return spellings.currencies(read_landed(spark, data_dir, "raw_transactions"))


def payment_method_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw payment method to its standard name."""
    return spellings.payment_methods(read_landed(spark, data_dir, "raw_transactions"))


def device_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw device type to its standard name."""
    return spellings.devices(read_landed(spark, data_dir, "raw_transactions"))


def status_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw status to its cleaned value."""
    return spellings.build_status_mapping(
        read_landed(spark, data_dir, "raw_transactions")
    )


def city_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw customer city to its cleaned value."""
    return spellings.build_city_mapping(
        read_landed(spark, data_dir, "raw_transactions")
    )


def timestamp_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw payment timestamp to its matching format and parsed value."""
    return spellings.build_timestamp_mapping(
        read_landed(spark, data_dir, "raw_transactions")
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleansing and return them with the rejection reason."""
    rejected = rejects.rejected_rows(read_landed(spark, data_dir, "raw_transactions"))
    quarantined = Warehouse.in_scratch(spark).replace(
        "quarantine", "transactions", rejected
    )
    amount = nanvl("amount", lit(None)).alias("amount")
    return quarantined.select(
        "transaction_id", "customer_id", amount, "data_source", "ingested_at", "reason"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated transaction id with its conflicting fields."""
    return rejects.find_duplicate_conflicts(
        read_landed(spark, data_dir, "raw_transactions")
    )


def orphan_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant ids that have payments but no master record."""
    payments = load_payments(spark, data_dir)
    return audits.find_orphan_merchants(payments, load_merchants(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts per load date and source."""
    bronze = read_landed(spark, data_dir, "raw_transactions")
    merchants = load_merchants(spark, data_dir)
    return audits.reconcile_loads(bronze, clean_transactions(bronze), merchants)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment ingestion delays by source."""
    return audits.arrival_delays(load_payments(spark, data_dir, through="ingested_at"))


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned payments per source with missing ids or timestamps, or unrecognized values."""
    return audits.remaining_issues(
        load_enriched_payments(spark, data_dir, through="ingested_at")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column for null, blank and padded values, cardinality and length."""
    return union_all(
        profile_columns(
            read_landed(spark, data_dir, f"raw_{feed}"), schema.names
        ).select(lit(f"raw_{feed}").alias("table_name"), "*")
        for feed, schema in FEEDS.items()
    )


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed records of both feeds and return the quarantined malformed lines."""
    feeds = {feed: read_landed_lines(spark, data_dir, feed) for feed in FEEDS}
    return feed_lines.ingest_with_quarantine(feeds, Warehouse.in_scratch(spark))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in each feed."""
    return union_all(
        feed_lines.observed_fields(feed, read_landed_lines(spark, data_dir, feed))
        for feed in FEEDS
    )
