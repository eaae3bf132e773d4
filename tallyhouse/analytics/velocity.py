"""Velocity features: customer activity in the 10 minutes and 24 hours up to each payment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    unix_seconds,
    zeroifnull,
)

from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import has_customer, has_status, has_time
from tallyhouse.functions.times import DAY, MINUTE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.rules import FAILED
from tallyhouse.sources.scratch import materialize

_FEATURES = [
    "payments_10m",
    "payments_24h",
    "failed_24h",
    "amount_24h",
    "merchants_24h",
    "seconds_since_previous",
]


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """Compute trailing counts, amount and distinct merchants for each payment's customer.

    Payments without a timestamp or customer are excluded. Each window ends at the payment's
    second, inclusive, so it includes other payments made in the same second.
    """
    id_columns = ["transaction_id", "customer_id", "transaction_timestamp"]
    events = payments.filter(has_time() & has_customer()).select(
        *id_columns,
        "merchant_id",
        unix_seconds("transaction_timestamp").alias("second"),
        lit(1).alias("rows"),
        has_status(FAILED).cast("int").alias("failures"),
        to_units(col("amount")).alias("units"),
    )
    regular_events, hot_events = split_hot_keys(materialize(events), ["customer_id"])
    # Repartition by customer once so that both window sorts share a single shuffle.
    flagged = _with_run_boundaries(
        regular_events.repartition("customer_id"), ["customer_id"]
    )
    result = _with_trailing_windows(flagged, ["customer_id"]).select(
        *id_columns, *_FEATURES
    )
    if hot_events is None:
        return result
    features = materialize(_compute_features_by_day(hot_events))
    joined = lookup_join(
        hot_events, features, ["customer_id", "second"], "transaction_id"
    )
    return result.unionByName(joined.select(*id_columns, *_FEATURES))


def _with_run_boundaries(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the start and end of each run of payments to one merchant with gaps under a day.

    A merchant stays in the 24-hour window from the start of a run until a day after its end,
    so the distinct count can be computed from sums of these flags.
    """
    second = col("second")
    merchant_window = Window.partitionBy(*keys, "merchant_id").orderBy(second)

    def is_run_boundary(gap: Column) -> Column:
        return (gap.isNull() | (gap >= DAY)).cast("int")

    return events.withColumns(
        {
            "starts_run": is_run_boundary(second - lag(second).over(merchant_window)),
            "ends_run": is_run_boundary(lead(second).over(merchant_window) - second),
        }
    )


def _with_trailing_windows(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the trailing-window features in linear time per window partition.

    Spark would recompute a sliding frame for every row, so each window is the difference of two
    running sums.
    """
    second = col("second")
    window = Window.partitionBy(*keys).orderBy(second)

    def running_agg(measure: Column, seconds_ago: int) -> Column:
        return measure.over(
            window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
        )

    def trailing_sum(
        seconds: int, add_col: str, subtract_col: str | None = None
    ) -> Column:
        expired = zeroifnull(running_agg(F.sum(subtract_col or add_col), seconds))
        return running_agg(F.sum(add_col), 0) - expired

    return flagged.withColumns(
        {
            "payments_10m": trailing_sum(10 * MINUTE, "rows"),
            "payments_24h": trailing_sum(DAY, "rows"),
            "failed_24h": trailing_sum(DAY, "failures"),
            "amount_24h": from_units(trailing_sum(DAY, "units")),
            "merchants_24h": trailing_sum(DAY, "starts_run", "ends_run"),
            "seconds_since_previous": second - running_agg(F.max(second), 1),
        }
    )


def _compute_features_by_day(events: DataFrame) -> DataFrame:
    """Compute per-second features for hot-key customers, partitioning by day to limit skew.

    Each partition also gets a copy of the customer's previous active day, which covers the full
    lookback. Events are pre-aggregated per second before each sort, so a window partition has
    at most ``2 * DAY`` rows.
    """
    measures = ["rows", "failures", "units"]
    day = floor(col("second") / DAY)
    totals = materialize(
        _aggregate_per_second(
            events, ["customer_id", "merchant_id"], measures
        ).withColumn("day", day)
    )
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = (
        totals.select("customer_id", "day").distinct().withColumn("next_day", next_day)
    )
    exploded = lookup_join(
        totals, materialize(days), ["customer_id", "day"], "second"
    ).withColumn("handled_on", explode(array_compact(array("day", "next_day"))))
    keys = ["customer_id", "handled_on"]
    flagged = _with_run_boundaries(exploded, keys)
    per_second = _aggregate_per_second(
        flagged, keys, [*measures, "starts_run", "ends_run"]
    )
    features = _with_trailing_windows(per_second, keys).filter(col("handled_on") == day)
    return features.select("customer_id", "second", *_FEATURES)


def _aggregate_per_second(
    events: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return events.groupBy(*keys, "second").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
