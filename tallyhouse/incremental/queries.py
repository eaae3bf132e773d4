"""Incremental jobs that read the landing folder ``data_dir`` and write to scratch tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import derived, lifecycle
from tallyhouse.incremental.ledger import Ledger
from tallyhouse.operators.batching import range_upper_bounds, range_filters
from tallyhouse.plans import bronze, gold, silver
from tallyhouse.plans.inputs import (
    load_enriched_payments,
    load_merchants,
    load_payments,
)
from tallyhouse.schemas import MERCHANT_FEED, PAYMENT
from tallyhouse.sources.landing import read_landed, read_landed_lines
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def _get_run_cutoffs(landed_df: DataFrame, n_runs: int) -> list[datetime]:
    return range_upper_bounds(landed_df, "ingested_at", n_runs) or [datetime.now(UTC)]


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment transitions between each pair of statuses."""
    updates_df = read_landed(spark, data_dir, "transaction_updates")
    return lifecycle.count_status_changes(load_payments(spark, data_dir), updates_df)


def refund_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunded GMV and days to refund for each merchant category."""
    updates_df = read_landed(spark, data_dir, "transaction_updates")
    return lifecycle.compute_refunds_by_category(
        load_enriched_payments(spark, data_dir), updates_df
    )
