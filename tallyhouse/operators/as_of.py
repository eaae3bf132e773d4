"""Point-in-time (as-of) joins between events and versioned records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_previous


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    spread_by: str,
    version_threshold: int = 64,
) -> DataFrame:
    """Left-join each event to the version with its key and ``valid_from <= time_col < valid_to``.

    A key's validity intervals must not overlap, and a null bound is unbounded. Events with a null
    timestamp never match. If no key has more than ``version_threshold`` versions, this is a join
    with a range condition. Otherwise, events and versions are unioned, sorted and forward-filled,
    so the cost scales with the sum of their row counts rather than the product.
    """
    has_long_history = not (
        versions.groupBy(key).count().filter(col("count") > version_threshold).isEmpty()
    )
    if not has_long_history:
        range_condition = _is_valid_at(
            col("valid_from"), col("valid_to"), col(time_col)
        )
        return lookup_join(events, versions, [key], spread_by, where=range_condition)

    attributes = [name for name in versions.columns if name != key]
    version_starts = versions.select(
        key, col("valid_from").alias(time_col), struct(*attributes).alias("opened")
    )
    timeline = events.unionByName(version_starts, allowMissingColumns=True)
    is_event = col("opened").isNull()
    order_by = [asc_nulls_first(time_col), is_event, spread_by]
    latest = col("latest")
    valid = when(
        _is_valid_at(latest["valid_from"], latest["valid_to"], col(time_col)), latest
    )
    return (
        with_previous(timeline, [key], order_by, col("opened"), "latest")
        .filter(is_event)
        .select(*events.columns, *(valid[name].alias(name) for name in attributes))
    )


def _is_valid_at(start: Column, end: Column, time: Column) -> Column:
    return (
        time.isNotNull()
        & (start.isNull() | (start <= time))
        & (end.isNull() | (time < end))
    )
