"""Schema enforcement, lineage columns and unions."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

_LAYER_TIMESTAMP_COLUMNS = {
    "bronze": "ingested_at",
    "silver": "transformed_at",
    "gold": "enriched_at",
}


def enforce_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``. Values that cannot be cast become null."""
    actual_schema = df.schema
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in schema
        if actual_schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def with_layer_metadata(
    df: DataFrame, layer: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the ``layer`` name and its processing timestamp.

    ``run_time`` defaults to the current time. A naive datetime is treated as UTC.
    """
    if run_time is None:
        timestamp = current_timestamp()
    else:
        timestamp = lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))
    return df.withColumns(
        {"layer": lit(layer), _LAYER_TIMESTAMP_COLUMNS[layer]: timestamp}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
