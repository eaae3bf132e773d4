"""Feeds to bronze: ingest JSON Lines files, rejecting the entire file if a line is malformed."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.jobs.together import for_each_table
from tallyhouse.operators.shaping import union_all
from tallyhouse.plans import bronze
from tallyhouse.rules import FEED_SOURCE
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.feeds import read_feed_lines
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

AUDIT_TABLES = {feed: ("audit", f"{feed}_files") for feed in FEEDS}


def ingest_feed(
    feed: str,
    folder: str,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    source: str = FEED_SOURCE,
) -> DataFrame:
    """Rebuild the bronze table ``feed`` from ``folder`` and return a per-file audit report.

    The report is also written to ``audit/<feed>_files`` so that rejected files can be requested
    again.
    """
    lines_df = read_feed_lines(warehouse.spark, folder)
    audit_df = warehouse.replace(*AUDIT_TABLES[feed], bronze.audit_files(lines_df))
    if rejected_count := bronze.rejected_files(audit_df).count():
        logger.warning(
            "Rejected %d of the files in %s for malformed lines", rejected_count, folder
        )
    parsed_df = bronze.parse_lines(bronze.drop_rejected_files(lines_df, audit_df))
    warehouse.replace(
        "bronze",
        feed,
        bronze.to_bronze_records(parsed_df, FEEDS[feed], run_time, source),
    )
    return audit_df.select(lit(feed).alias("feed"), "*")


def ingest(
    transactions_folder: str,
    merchants_folder: str,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    source: str = FEED_SOURCE,
) -> DataFrame:
    """Rebuild both bronze tables and return the combined per-file audit report."""
    folders = {"transactions": transactions_folder, "merchants": merchants_folder}
    run_time = run_time or datetime.now(UTC)
    reports = for_each_table(
        warehouse.spark,
        folders,
        lambda feed: ingest_feed(feed, folders[feed], warehouse, run_time, source),
    )
    return union_all(reports.values())
