"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.times import months_apart

_STEPS = {
    "day": (lambda start, end: datediff(end, start), date_add),
    "month": (months_apart, add_months),
}


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: Literal["day", "month"],
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill each key's missing periods, up to its last period or ``through``.

    ``series`` must have one row per key and period, so the date range bounds the rows per key.
    """
    period_diff, add_periods = _STEPS[step]
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    trailing_gap = lit(0) if through is None else period_diff(period_col, through)
    gap_size = coalesce(period_diff(period_col, next_period) - 1, trailing_gap)
    offset = col("_offset")
    measures = series.drop(*keys, period_col).columns
    return (
        series.withColumn("_skipped", gap_size)
        .withColumn("_offset", explode(sequence(lit(0), "_skipped")))
        .select(
            *keys,
            add_periods(period_col, offset).alias(period_col),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
