"""Exact medians that never hold a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.ordered import with_running_totals


def with_value_ranks(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that :func:`median` needs.

    ``counts`` must have one row per key and value, with its frequency in the ``rows`` column.
    """
    return with_running_totals(counts, keys, [value_col], ["rows"])


def median(value_col: str) -> Column:
    """Return a median aggregate over the output of :func:`with_value_ranks`.

    For an even count, the two middle values are averaged.
    """
    twice_rank = 2 * col("running_rows")
    total_rows = col("total_rows")
    lower = F.min(when(twice_rank >= total_rows, col(value_col)))
    upper = F.min(when(twice_rank > total_rows, col(value_col)))
    return (lower + upper) / 2
