"""Alerts for customers with consecutive failed payments.

A customer's history is a sequence of *segments*: zero or more failures, optionally followed by
another outcome that breaks the streak. Events in the same second form one segment, and
consecutive segments up to a break can be merged into one. Between batches, the job's state holds
the per-second segments of the last day, which late events can still affect, and one aggregated
segment for any unbroken streak before that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import TOTAL_UNITS_TYPE, from_units, to_units
from tallyhouse.functions.predicates import has_customer, has_status
from tallyhouse.functions.times import DAY
from tallyhouse.rules import FAILED
from tallyhouse.sources.numbered import NumberedFolders
from tallyhouse.streaming.events import event_time_watermark
from tallyhouse.streaming.sinks import IncrementalResultTable, cached, for_each_batch


def maintain_streaks(
    events: DataFrame, alerts: IncrementalResultTable, min_failures: int = 3
) -> DataStreamWriter:
    """Maintain a table of streaks with at least ``min_failures`` failures.

    A late-arriving successful payment can split a streak.
    """
    segment_store = NumberedFolders(events.sparkSession, f"{alerts.folder}/steps")
    meets_threshold = col("failures") >= min_failures
    is_complete = col("is_whole")

    def update_streaks(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_segments(_events_to_segments(batch_df), "second").drop("second")
        ) as segments:
            is_before_watermark = col("until") < event_time_watermark(
                segments, col("until")
            )
            is_finalized = is_before_watermark & col("is_broken")
            if (previous_df := segment_store.read_before(batch_id)) is not None:
                segments = (
                    previous_df.filter(~is_complete)
                    .drop(is_complete)
                    .unionByName(segments)
                )
            merged_df = _aggregate_history(
                segments.filter(is_before_watermark), meets_threshold
            ).unionByName(segments.filter(~is_before_watermark))
            retained_df = merged_df.filter(meets_threshold | ~is_finalized)
            segment_store.write(
                batch_id, retained_df.withColumn("is_whole", is_finalized)
            )

        state_df = segment_store.read([batch_id])
        provisional_streaks = _merge_segments_between_breaks(
            state_df.filter(~is_complete)
        ).drop("breaks")
        streaks = (
            state_df.filter(is_complete)
            .drop(is_complete)
            .unionByName(provisional_streaks)
        )
        alerts.write(batch_id, streaks.filter(meets_threshold), is_settled=is_finalized)

    return for_each_batch(events.filter(has_customer()), alerts.folder, update_streaks)


def read_streaks(alerts: IncrementalResultTable) -> DataFrame:
    """Return all failure streaks. A streak is ongoing until a non-failure event breaks it."""
    return alerts.read().select(
        "customer_id",
        "first_failed_at",
        "last_failed_at",
        "failures",
        from_units(col("units")).alias("failed_amount"),
        (~col("is_broken")).alias("is_ongoing"),
    )


def _events_to_segments(events: DataFrame) -> DataFrame:
    event_time = col("transaction_timestamp")
    is_failure = has_status(FAILED)
    return events.select(
        "customer_id",
        unix_seconds(event_time).alias("second"),
        unix_seconds(event_time).alias("until"),
        when(is_failure, event_time).alias("first_failed_at"),
        when(is_failure, event_time).alias("last_failed_at"),
        is_failure.cast("int").alias("failures"),
        when(is_failure, to_units(col("amount"))).alias("units"),
        (~is_failure).alias("is_broken"),
    )


def _aggregate_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate segments by customer and ``group_cols``."""
    return segments.groupBy("customer_id", *group_cols).agg(
        F.max("until").alias("until"),
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").alias("failures"),
        F.sum("units").cast(TOTAL_UNITS_TYPE).alias("units"),
        bool_or("is_broken").alias("is_broken"),
    )


def _merge_segments_between_breaks(
    segments: DataFrame, *partition_cols: str
) -> DataFrame:
    """Merge segments up to each break or the partition's end, counting preceding ``breaks``."""
    window_spec = Window.partitionBy("customer_id", *partition_cols).orderBy("until")
    prior_breaks = count_if("is_broken").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_segments(
        segments.withColumn("breaks", prior_breaks), *partition_cols, "breaks"
    )


def _aggregate_history(segments: DataFrame, meets_threshold: Column) -> DataFrame:
    """Merge an arbitrarily long history of segments into streaks.

    Segments are pre-aggregated by day. A streak between two breaks on the same day is already
    complete, so at most two segments per day, the first and the last, are shuffled to the task
    that merges a customer's streaks across days.
    """
    daily_segments = _merge_segments_between_breaks(
        segments.withColumn("day", floor(col("until") / DAY)), "day"
    )
    is_intraday = (col("breaks") > 0) & col("is_broken")
    retained_df = daily_segments.filter(meets_threshold | ~is_intraday).withColumn(
        "day", when(is_intraday, col("day"))
    )
    return _merge_segments_between_breaks(retained_df, "day").drop("day", "breaks")
