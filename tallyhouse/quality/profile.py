"""Column-level profiling of raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    explode,
    isnan,
    lit,
    trim,
    when,
)
from pyspark.sql.types import DoubleType

from tallyhouse.operators.sizing import bounded_tasks
from tallyhouse.sources.scratch import materialize


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with null, distinct, blank and padded counts and maximum length.

    All columns share one scan and one large shuffle: value counts are computed first, and every
    statistic is derived from them. NaN is treated as null in double columns.
    The profile is materialized eagerly, with a bounded number of values per task.
    """
    double_cols = [name for name in columns if df.schema[name].dataType == DoubleType()]

    def cast_to_string(name: str) -> Column:
        value = col(name)
        if name in double_cols:
            value = when(value == 0, 0.0).when(~isnan(value), value)
        return value.cast("string").alias(name)

    unpivoted = df.select(*map(cast_to_string, columns)).unpivot(
        [], list(columns), "column_name", "value"
    )
    # Add a zero count per column so every column appears in the result even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    value_counts = unpivoted.groupBy("column_name", "value").count().union(placeholders)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def null_if_double(statistic: Column) -> Column:
        return when(~col("column_name").isin(double_cols), statistic)

    value, trimmed = col("value"), trim("value")
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        null_if_double(count_where(trimmed == "")).alias("blank_count"),
        null_if_double(count_where((trimmed != "") & (trimmed != value))).alias(
            "padded_count"
        ),
        null_if_double(F.max(char_length(value))).alias("max_length"),
    )
    with bounded_tasks(df):
        return materialize(profile)
