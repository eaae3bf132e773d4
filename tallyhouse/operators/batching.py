"""Range-based splitting of a table into batches of roughly equal size."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.types import TimestampType

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def range_upper_bounds(
    df: DataFrame, column: str, num_ranges: int
) -> list[int] | list[datetime]:
    """Return up to ``num_ranges`` distinct inclusive upper bounds of a timestamp or int column."""
    is_timestamp = df.schema[column].dataType == TimestampType()
    value = unix_micros(column) if is_timestamp else col(column)
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_value = df.agg(
        percentile_approx(value, fractions, 100), F.max(value)
    ).first()
    bounds = sorted({*quantiles[:-1], max_value}) if quantiles else []
    return (
        [_EPOCH + timedelta(microseconds=bound) for bound in bounds]
        if is_timestamp
        else bounds
    )


def range_filters(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Return one predicate per range, in order. Every value matches exactly one predicate."""
    bounds = [None, *range_upper_bounds(df, column, num_ranges)[:-1], None]
    return [
        (lit(True) if low is None else col(column) > low)
        & (lit(True) if high is None else col(column) <= high)
        for low, high in pairwise(bounds)
    ]
