"""Silver to gold: write the enriched fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans.gold import enrich_transactions
from tallyhouse.sources.warehouse import Warehouse

GOLD_TABLE = "gold_enriched_transactions"
# The join shuffles full rows from highly compressed tables. Small partitions are coalesced.
_JOIN_EXPANSION = 12


def enrich(
    transactions: DataFrame,
    merchants: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the gold table from silver and report its row and column counts.

    ``partition_by`` (e.g. year and month) enables partition pruning for downstream reads. It
    adds a shuffle, which prevents each task from writing a small file to every partition.
    """
    enriched_df = enrich_transactions(transactions, merchants, run_time)
    if partition_by:
        enriched_df = enriched_df.hint("rebalance", *partition_by)
    with bounded_tasks(transactions, merchants, expansion=_JOIN_EXPANSION):
        gold_df = warehouse.replace("gold", GOLD_TABLE, enriched_df, partition_by)
    return gold_df.agg(
        lit(GOLD_TABLE).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(gold_df.columns)).alias("column_count"),
    )
