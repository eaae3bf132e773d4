"""The four warehouse pipeline stages, each of which can be run on its own."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.measures import gmv
from tallyhouse.functions.money import sum_of_totals
from tallyhouse.jobs.cleanse import cleanse
from tallyhouse.jobs.enrich import GOLD_TABLE, enrich
from tallyhouse.jobs.ingest import ingest
from tallyhouse.jobs.publish import compute_control_totals, publish_marts
from tallyhouse.operators.shaping import union_all
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.schemas import FEEDS, MARTS
from tallyhouse.sources.warehouse import Warehouse

# Output tables of each stage, in execution order.
STAGE_TABLES = {
    "bronze": [("bronze", feed) for feed in FEEDS],
    "silver": [("silver", feed) for feed in FEEDS],
    "gold": [("gold", GOLD_TABLE)],
    "marts": [("gold", mart) for mart in MARTS],
}
STAGES = tuple(STAGE_TABLES)


def run_stage(
    stage: str,
    warehouse: Warehouse,
    feed_folders: Sequence[str] = (),
    run_time: datetime | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild one stage's tables from the previous stage's output and return its report.

    No other tables change, so downstream tables stay stale until their own stage runs. Only
    ``bronze`` requires ``feed_folders``: the transactions folder, then the merchants folder.
    """

    def read_tables(upstream_stage: str) -> list[DataFrame]:
        return [warehouse.read(*table) for table in STAGE_TABLES[upstream_stage]]

    if stage == "bronze" and len(feed_folders) != len(FEEDS):
        raise ValueError("The bronze stage needs the folders of both feeds.")
    jobs = {
        "bronze": lambda: ingest(*feed_folders, warehouse, run_time),
        "silver": lambda: cleanse(*read_tables("bronze"), warehouse, run_time, rules),
        "gold": lambda: enrich(*read_tables("silver"), warehouse, run_time),
        "marts": lambda: publish_marts(*read_tables("gold"), warehouse, rules),
    }
    return jobs[stage]()


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the GMV of each of the ten tables."""

    def summarize_table(layer: str, table: str) -> DataFrame:
        has_gmv = layer != "bronze" and table != "merchants"
        return warehouse.read(layer, table).agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            (gmv() if has_gmv else lit(None).cast("double")).alias("gmv"),
        )

    marts_df = compute_control_totals(
        {name: warehouse.read("gold", name) for name in MARTS}
    ).select(
        lit("gold").alias("layer"),
        col("mart_name").alias("table_name"),
        "row_count",
        "gmv",
    )
    summaries = [
        summarize_table(*table)
        for stage in STAGES[:-1]
        for table in STAGE_TABLES[stage]
    ]
    return union_all([*summaries, marts_df])


def summarize_categories_by_table(warehouse: Warehouse) -> DataFrame:
    """Return row counts and GMV per merchant category in each layer.

    Shows how far a merchant master data update has propagated.
    """
    measures = {
        ("silver", "merchants"): lit(None).cast("double"),
        ("gold", GOLD_TABLE): gmv(),
        ("gold", "merchants_mart"): sum_of_totals(col("total_gross_merchandise_value")),
    }
    return union_all(
        warehouse.read(layer, table)
        .groupBy(lit(table).alias("table_name"), "merchant_category")
        .agg(count("*").alias("row_count"), measure.alias("gmv"))
        for (layer, table), measure in measures.items()
    )
