"""Batch jobs that read the landing folder ``data_dir`` and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import schemas
from tallyhouse.jobs.cleanse import cleanse
from tallyhouse.jobs.dashboard import dashboard
from tallyhouse.jobs.enrich import GOLD_TABLE
from tallyhouse.jobs.from_landing import build_scratch_warehouse, unpacked_feeds
from tallyhouse.jobs.ingest import ingest, ingest_feed
from tallyhouse.jobs.publish import export_marts, publish_marts
from tallyhouse.jobs.refresh import FullRefresh
from tallyhouse.jobs.stages import STAGES, summarize_categories_by_table, run_stage
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans import silver
from tallyhouse.plans.inputs import load_enriched_payments, load_merchants
from tallyhouse.plans.marts import all_marts
from tallyhouse.rules import DEFAULT_RULES
from tallyhouse.sources.landing import read_landed
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def _build_bronze_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    with unpacked_feeds(spark, data_dir, [feed]) as [folder]:
        ingest_feed(feed, folder, warehouse)
    columns = schemas.FEEDS[feed].names + schemas.BRONZE_LINEAGE.names
    return warehouse.read("bronze", feed).select(columns)


def _cleanse_landed(data_dir: str, warehouse: Warehouse) -> DataFrame:
    transactions = read_landed(warehouse.spark, data_dir, "raw_transactions")
    return cleanse(
        transactions, read_landed(warehouse.spark, data_dir, "raw_merchants"), warehouse
    )


def feeds_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both JSON Lines feeds and return the per-file audit report."""
    warehouse = Warehouse.in_scratch(spark)
    with unpacked_feeds(spark, data_dir) as folders:
        return ingest(*folders, warehouse)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table of raw records from the well-formed transaction files."""
    return _build_bronze_table(spark, data_dir, "transactions")


def bronze_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table of raw records from the well-formed merchant files."""
    return _build_bronze_table(spark, data_dir, "merchants")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables and report the number of rows read, removed and written."""
    return _cleanse_landed(data_dir, Warehouse.in_scratch(spark))


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver fact table: one standardised row per transaction with a valid amount."""
    cleaned_df = silver.clean_transactions(
        read_landed(spark, data_dir, "raw_transactions")
    )
    return Warehouse.in_scratch(spark).replace("silver", "transactions", cleaned_df)


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver dimension table: one standardised row per merchant."""
    cleaned_df = load_merchants(spark, data_dir)
    return Warehouse.in_scratch(spark).replace("silver", "merchants", cleaned_df)


def gold_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, then build and return the gold table."""
    warehouse = Warehouse.in_scratch(spark)
    _cleanse_landed(data_dir, warehouse)
    run_stage("gold", warehouse)
    return warehouse.read("gold", GOLD_TABLE)


def gold_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marts from the stored gold table and report their control totals."""
    gold_df = gold_transactions(spark, data_dir)
    return publish_marts(gold_df, Warehouse.in_scratch(spark), DEFAULT_RULES)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from feeds to marts and return a summary of the ten output tables."""
    warehouse = Warehouse.in_scratch(spark)
    with unpacked_feeds(spark, data_dir) as folders:
        refresh = FullRefresh(*folders, warehouse)
        refresh.run()
    return refresh.summary()


def full_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after silver, resume it and return the daily trend mart."""
    warehouse = Warehouse.in_scratch(spark)
    with unpacked_feeds(spark, data_dir) as folders:
        FullRefresh(*folders, warehouse).run(until="silver")
        FullRefresh(*folders, warehouse).resume()
    return warehouse.read("gold", "transaction_trend_mart")


def stage_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a new merchant export through a fully built warehouse, one stage at a time."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    snapshots = []
    with unpacked_feeds(spark, data_dir, ["merchants"]) as [folder]:
        ingest_feed("merchants", folder, warehouse)
    for stage in STAGES[1:]:
        run_stage(stage, warehouse)
        snapshots.append(
            summarize_categories_by_table(warehouse).select(
                lit(stage).alias("after_stage"), "*"
            )
        )
    return union_all(snapshots)


def dashboard_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marts and compute all six dashboard reports using only those marts."""
    marts_warehouse = Warehouse.in_scratch(spark)
    publish_marts(gold_transactions(spark, data_dir), marts_warehouse, DEFAULT_RULES)
    return dashboard(marts_warehouse)


def dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five marts as CSV and return the merchants mart read back from the export."""
    gold_df = load_enriched_payments(spark, data_dir)
    with bounded_tasks(gold_df):
        marts = all_marts(materialize(gold_df), DEFAULT_RULES)
    return export_marts(spark, marts, scratch_folder(spark, "dashboard"))[
        "merchants_mart"
    ]
