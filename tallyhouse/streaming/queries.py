"""Backfill the streaming jobs from the landing folder ``data_dir`` into scratch tables.

Each job is stopped after every batch and restarted from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.incremental.derived import read_merchant_totals, refresh_merchant_totals
from tallyhouse.plans.inputs import load_merchants, load_payments
from tallyhouse.sources.landing import read_landed, read_landed_lines
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.streaming import layers, pending, sessions, streaks, windows
from tallyhouse.streaming.events import get_on_time_events
from tallyhouse.streaming.running import StreamJob, replay_tables
from tallyhouse.streaming.sinks import IncrementalResultTable


def _replay_payments(spark: SparkSession, data_dir: str, job: StreamJob) -> None:
    replay_tables(
        [read_landed(spark, data_dir, "raw_transactions")], "ingested_at", job
    )


def _replay_events(
    spark: SparkSession, data_dir: str, job: StreamJob, *arguments
) -> None:
    _replay_payments(
        spark, data_dir, lambda stream: job(get_on_time_events(stream), *arguments)
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction feed as a stream of lines and return the bronze table."""
    folder = scratch_folder(spark, "landed")
    lines = read_landed_lines(spark, data_dir, "transactions")
    replay_tables(
        [lines],
        "line_id",
        lambda stream: layers.ingest_lines(stream, "transactions", folder),
    )
    return spark.read.schema(schemas.STREAMED_BRONZE).parquet(f"{folder}/bronze")


def stream_category_hourly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly payment count and GMV per merchant category."""
    merchants = materialize(load_merchants(spark, data_dir))
    hourly_table = IncrementalResultTable(spark, scratch_folder(spark, "hours"))
    _replay_events(
        spark, data_dir, windows.maintain_category_hours, merchants, hourly_table
    )
    return windows.read_hourly_category_metrics(hourly_table)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity sessions."""
    sessions_table = IncrementalResultTable(spark, scratch_folder(spark, "sessions"))
    _replay_events(spark, data_dir, sessions.maintain_sessions, sessions_table)
    return sessions.read_sessions(sessions_table)


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive failed payments per customer."""
    alerts_table = IncrementalResultTable(spark, scratch_folder(spark, "streaks"))
    _replay_events(spark, data_dir, streaks.maintain_streaks, alerts_table)
    return streaks.read_streaks(alerts_table)
