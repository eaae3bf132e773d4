"""Bronze to silver: write the cleansed tables and report removed row counts."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.jobs.together import for_each_table
from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.plans import silver
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.sources.warehouse import Warehouse


def cleanse(
    transactions: DataFrame,
    merchants: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild both silver tables from bronze and report invalid and duplicate row counts.

    Counts are computed from one column of each input and from the written tables. Unlike
    counters updated during the write, they stay accurate when Spark retries a task.
    """
    run_time = run_time or datetime.now(UTC)
    cleaned = {
        "transactions": silver.clean_transactions(transactions, run_time, rules),
        "merchants": silver.clean_merchants(merchants, run_time),
    }
    with bounded_tasks(transactions, merchants):
        stored = for_each_table(
            warehouse.spark,
            cleaned,
            lambda name: warehouse.replace("silver", name, cleaned[name]),
        )

    def count_removed_rows(
        name: str, df: DataFrame, invalid_count: Column
    ) -> DataFrame:
        counts_df = df.agg(
            count("*").alias("rows_read"), invalid_count.alias("invalid_rows")
        )
        removed_count = col("rows_read") - col("rows_written")
        return counts_df.withColumn(
            "rows_written", stored[name].agg(count("*")).scalar()
        ).select(
            lit(name).alias("table_name"),
            "rows_read",
            "invalid_rows",
            (removed_count - col("invalid_rows")).alias("duplicate_rows"),
            removed_count.alias("rows_removed"),
            "rows_written",
        )

    invalid_amount_count = count("*") - count_if(silver.has_valid_amount(rules))
    # Rows with a null merchant_id count as one invalid row; the rest count as its duplicates.
    invalid_id_count = (count("*") > count("merchant_id")).cast("long")
    return count_removed_rows(
        "transactions", transactions, invalid_amount_count
    ).unionByName(count_removed_rows("merchants", merchants, invalid_id_count))
