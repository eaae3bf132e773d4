"""The payment event stream used for real-time monitoring."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from tallyhouse.functions.times import DAY, HOUR, period_number, seconds_between
from tallyhouse.operators.dedup import drop_local_duplicates
from tallyhouse.plans.silver import get_valid_transactions
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.schemas import PAYMENT

MAX_DELAY = DAY


def get_on_time_events(
    raw_transactions: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid, deduplicated payments ingested within a day of their event time.

    ``raw_transactions`` must be read in ``ingested_at`` order. Lateness is computed from each
    row's event and ingestion times, so the result is independent of micro-batch boundaries. The
    watermark only evicts state and never drops an event.
    """
    delay = seconds_between("transaction_timestamp", "ingested_at")
    valid_df = get_valid_transactions(raw_transactions, rules).select(
        *PAYMENT.names, delay.between(0, MAX_DELAY).alias("is_timely")
    )
    on_time_df = drop_local_duplicates(valid_df).filter("is_timely").drop("is_timely")
    # Add one second because Spark treats a row exactly at the watermark as late.
    return _deduplicate_events(
        on_time_df.withWatermark("transaction_timestamp", f"{MAX_DELAY + 1} seconds")
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keying state on event time, transaction ID and a 64-bit row hash.

    The hash only has to distinguish rows with the same ID and timestamp, and columns that the
    job does not use are not shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*events.columns, *map(isnull, events.columns))
    # State is sorted by key, so leading with the hour co-locates events that arrive together.
    hour = period_number("transaction_timestamp", HOUR)
    keyed_df = events.withColumns({"_hour": hour, "_content": row_hash})
    dedup_keys = ["_hour", "transaction_timestamp", "_content", "transaction_id"]
    return keyed_df.dropDuplicates(dedup_keys).select(events.columns)


def event_time_watermark(df: DataFrame, event_time_seconds: Column) -> Column:
    """Return the earliest event time that can still arrive after ``df``, in epoch seconds."""
    max_event_time = df.agg(F.max(event_time_seconds)).first()[0]
    return lit(-math.inf if max_event_time is None else max_event_time - MAX_DELAY)
