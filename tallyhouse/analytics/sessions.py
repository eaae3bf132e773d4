"""Gap-based sessionization of each customer's payments.

Payments are pre-aggregated into time buckets one gap wide, so a bucket never spans two sessions.
Only these *partial sessions* are sorted, so the time range bounds the row count per customer.
A merged session is itself a valid partial session, which lets a stream merge incrementally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.functions.money import TOTAL_UNITS_TYPE, from_units, to_units
from tallyhouse.functions.predicates import has_customer, has_status, has_time
from tallyhouse.functions.times import period_number, seconds_between
from tallyhouse.rules import FAILED, SUCCESS


def build_partial_sessions(payments: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate payments into one partial session per customer and time bucket."""
    single_payment_sessions = payments.filter(has_time() & has_customer()).select(
        "customer_id",
        col("transaction_timestamp").alias("first_payment_at"),
        col("transaction_timestamp").alias("last_payment_at"),
        lit(1).alias("payments"),
        has_status(FAILED).cast("int").alias("failed"),
        when(has_status(SUCCESS), to_units(col("amount"))).alias("units"),
    )
    return _aggregate_sessions(
        single_payment_sessions, period_number("first_payment_at", gap_seconds)
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_payment_at")
    previous_end = F.max("last_payment_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = seconds_between(previous_end, "first_payment_at") > gap_seconds
    return _aggregate_sessions(
        partial_sessions.withColumn("is_new", is_new), count_if("is_new").over(window)
    )


def with_spend(sessions: DataFrame) -> DataFrame:
    """Convert ``units``, the exact total of successful payments, to a ``spend`` amount."""
    return sessions.withColumn("spend", from_units(col("units"))).drop("units")


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_key)
        .groupBy("customer_id", "group")
        .agg(
            F.min("first_payment_at").alias("first_payment_at"),
            F.max("last_payment_at").alias("last_payment_at"),
            F.sum("payments").alias("payments"),
            F.sum("failed").alias("failed"),
            F.sum("units").cast(TOTAL_UNITS_TYPE).alias("units"),
        )
        .drop("group")
    )
