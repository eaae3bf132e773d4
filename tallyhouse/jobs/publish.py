"""Gold to marts: publish the marts and export them for the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyhouse.functions.money import sum_of_totals
from tallyhouse.jobs.together import for_each_table
from tallyhouse.operators.shaping import union_all
from tallyhouse.operators.sizing import bounded_tasks, source_bytes
from tallyhouse.plans.marts import all_marts
from tallyhouse.rules import CleansingRules
from tallyhouse.schemas import MARTS
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.warehouse import Warehouse

# Columns of each mart whose sums reconcile to the gold table's transaction count and GMV.
_CONTROL_COLUMNS = {
    "merchants_mart": ("total_transactions", "total_gross_merchandise_value"),
    "customers_mart": ("total_transactions", "total_spend"),
    "payment_behavior_mart": ("transaction_count", None),
    "transaction_trend_mart": ("daily_transactions", "daily_gmv"),
    "executive_kpi_mart": ("total_transactions", "total_gmv"),
}


def publish_marts(
    gold_df: DataFrame, warehouse: Warehouse, rules: CleansingRules | None = None
) -> DataFrame:
    """Rebuild the five marts and report their row counts, column counts and control totals.

    If a write fails, the other marts are still written before the failure is raised.
    """
    with bounded_tasks(gold_df):
        marts = all_marts(gold_df, rules)
        stored_marts = for_each_table(
            warehouse.spark,
            marts,
            lambda name: warehouse.replace("gold", name, marts[name]),
        )
    return compute_control_totals(stored_marts)


def compute_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of totals per mart. Transaction counts and GMV must match across marts."""

    def summarize_mart(name: str, mart_df: DataFrame) -> DataFrame:
        count_col, gmv_col = _CONTROL_COLUMNS[name]
        return mart_df.agg(
            lit(name).alias("mart_name"),
            count("*").alias("row_count"),
            lit(len(mart_df.columns)).alias("column_count"),
            zeroifnull(F.sum(count_col)).alias("transactions"),
            (
                sum_of_totals(col(gmv_col)) if gmv_col else lit(None).cast("double")
            ).alias("gmv"),
        )

    return union_all(summarize_mart(name, mart_df) for name, mart_df in marts.items())


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite the CSV export of the five marts in ``folder`` and return them as read back.

    Raises ``ValueError`` if transaction counts differ across marts (e.g. one is stale from an
    earlier refresh), since the dashboard would be inconsistent.
    """
    with bounded_tasks(max(marts.values(), key=source_bytes)):
        for_each_table(
            spark, MARTS, lambda name: write_csv(marts[name], f"{folder}/{name}")
        )
    exported = read_exported_marts(spark, folder)
    totals = dict(
        compute_control_totals(exported).select("mart_name", "transactions").collect()
    )
    if len(set(totals.values())) > 1:
        raise ValueError(f"The exported marts count different transactions: {totals}")
    return exported


def read_exported_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five exported marts with their declared schemas."""
    return {
        name: read_csv(spark, f"{folder}/{name}", schema)
        for name, schema in MARTS.items()
    }
