"""Channel analytics: payment method mix, success rates by method and device, and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    timestamp_seconds,
    when,
)

from tallyhouse.functions.measures import percent, status_count, status_units
from tallyhouse.functions.money import from_units
from tallyhouse.functions.predicates import has_status, has_time, is_outage
from tallyhouse.functions.times import HOUR, period_number, utc_month
from tallyhouse.operators.joins import lookup_join
from tallyhouse.rules import FAILED, OTHER_METHOD, SUCCESS
from tallyhouse.sources.scratch import materialize

_METHOD_SHARE_COLUMNS = {
    "UPI": "upi_pct",
    "Credit Card": "credit_card_pct",
    "Debit Card": "debit_card_pct",
    "E-Wallet": "e_wallet_pct",
    "Net Banking": "net_banking_pct",
    OTHER_METHOD: "other_pct",
}


def compute_performance_cube(payments: DataFrame) -> DataFrame:
    """Compute a cube of success and failure metrics by method, device, amount bucket and peak flag."""
    dimensions = ["payment_method", "device_type", "amount_bucket", "is_peak_hour"]
    # The cube expands each input row 16x, so pre-aggregate to the finest grain first.
    base_totals = payments.groupBy(dimensions).agg(
        count("*").alias("rows"),
        status_count(SUCCESS).alias("successes"),
        status_count(FAILED).alias("failures"),
        status_units(SUCCESS).alias("success_units"),
        status_units(FAILED).alias("failed_units"),
    )
    return base_totals.cube(dimensions).agg(
        F.sum("rows").alias("payments"),
        percent(F.sum("successes"), F.sum("rows")).alias("success_rate"),
        percent(F.sum("failures"), F.sum("rows")).alias("failure_rate"),
        from_units(F.sum("success_units")).alias("gmv"),
        from_units(F.sum("failed_units")).alias("failed_amount"),
    )


def compute_monthly_method_mix(payments: DataFrame) -> DataFrame:
    """Return monthly payment counts with one percentage column per payment method."""
    share_cols = (
        percent(count_if(col("payment_method") == method), count("*")).alias(column)
        for method, column in _METHOD_SHARE_COLUMNS.items()
    )
    month = utc_month("transaction_timestamp").alias("month_start")
    return (
        payments.filter(has_time())
        .groupBy(month)
        .agg(count("*").alias("payments"), *share_cols)
    )


def detect_outages(payments: DataFrame) -> DataFrame:
    """Find runs of consecutive high-failure hours per payment method and summarize their impact."""
    method_hour_keys = ["payment_method", "hour"]
    # Per method and hour: one row for each customer with a failure, and one for all other payments.
    hourly_totals = materialize(
        payments.filter(has_time())
        .withColumn("hour", period_number("transaction_timestamp", HOUR))
        .groupBy(
            *method_hour_keys,
            when(has_status(FAILED), col("customer_id")).alias("victim")
        )
        .agg(
            count("*").alias("rows"),
            status_count(FAILED).alias("failures"),
            status_units(FAILED).alias("units"),
        )
    )
    # Gaps and islands: hour minus row number is constant across consecutive outage hours.
    row_num = row_number().over(Window.partitionBy("payment_method").orderBy("hour"))
    outage_hours = materialize(
        hourly_totals.groupBy(method_hour_keys)
        .agg(is_outage(F.sum("failures"), F.sum("rows")).alias("is_bad"))
        .filter("is_bad")
        .select(*method_hour_keys, (col("hour") - row_num).alias("episode"))
    )
    return (
        lookup_join(hourly_totals, outage_hours, method_hour_keys, "victim", "inner")
        .groupBy("payment_method", "episode")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR).alias("started_at"),
            timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended_at"),
            (F.max("hour") - F.min("hour") + 1).cast("int").alias("bad_hours"),
            F.sum("rows").alias("payments"),
            F.sum("failures").alias("failed"),
            from_units(F.sum("units")).alias("failed_amount"),
            count_distinct("victim").alias("affected_customers"),
        )
        .drop("episode")
    )
