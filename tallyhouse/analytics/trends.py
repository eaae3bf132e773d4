"""Time-series analytics for the payment network.

Windows without a high-cardinality partition key run only on daily, hourly or monthly aggregates,
whose row count is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.measures import percent, status_count, status_units
from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import has_customer, has_merchant, has_time
from tallyhouse.functions.times import day_name, months_apart, utc_month
from tallyhouse.operators.calendars import fill_gaps
from tallyhouse.operators.medians import median, with_value_ranks
from tallyhouse.rules import FAILED, REFUNDED, SUCCESS

_ACTIVITY_WINDOWS = (1, 7, 30)


def aggregate_quarterly_by_currency(payments: DataFrame) -> DataFrame:
    """Compute GMV, refunds and median amount per quarter and currency."""
    keys = ["transaction_year", "transaction_quarter", "transaction_currency"]
    amount_counts = payments.groupBy(*keys, "amount").agg(
        count("*").alias("rows"),
        status_count(SUCCESS).alias("successes"),
        status_count(REFUNDED).alias("refunds"),
    )
    units = to_units(col("amount"))
    return (
        with_value_ranks(amount_counts, keys, "amount")
        .groupBy(keys)
        .agg(
            F.sum("rows").alias("payments"),
            from_units(F.sum(units * col("successes"))).alias("gmv"),
            from_units(F.sum(units * col("refunds"))).alias("refunded_amount"),
            median("amount").alias("median_amount"),
        )
    )


def detect_volume_spikes(
    payments: DataFrame, baseline_days: int = 28, num_stddevs: float = 3.0
) -> DataFrame:
    """Flag days with volume more than ``num_stddevs`` standard deviations above the trailing mean."""
    daily_counts = payments.filter(has_time()).groupBy("transaction_date")
    daily_counts = fill_gaps(
        daily_counts.agg(count("*").alias("payments")), [], "transaction_date", "day"
    )
    baseline_window = Window.orderBy("transaction_date").rowsBetween(-baseline_days, -1)
    has_baseline = count("*").over(baseline_window) == baseline_days
    threshold = F.round(col("baseline_mean") + num_stddevs * col("baseline_stddev"), 6)
    return daily_counts.withColumns(
        {
            "baseline_mean": when(has_baseline, avg("payments").over(baseline_window)),
            "baseline_stddev": when(
                has_baseline, stddev_samp("payments").over(baseline_window)
            ),
        }
    ).withColumn("is_spike", (col("payments") > threshold).eqNullSafe(True))


def count_rolling_active_customers(payments: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts over the 1, 7 and 30 days ending on each date.

    For each date, a customer is counted once, via their most recent active day. Active days are
    aggregated by how long they remain the most recent, and only those counts are exploded by date.
    """
    date = col("transaction_date")
    max_window_days = max(_ACTIVITY_WINDOWS)
    next_active_date = lead(date).over(Window.partitionBy("customer_id").orderBy(date))
    activity_counts = (
        payments.filter(has_time() & has_customer())
        .select("customer_id", date)
        .distinct()
        .withColumn(
            "days_as_latest",
            least(datediff(next_active_date, date), lit(max_window_days)),
        )
        .groupBy(date, "days_as_latest")
        .count()
    )

    def count_active_within(days: int) -> Column:
        customer_count = when(col("age") < days, col("count")).otherwise(0)
        return F.sum(customer_count).alias(f"active_{days}d")

    rolling_counts = (
        activity_counts.withColumn(
            "age", explode(sequence(lit(0), col("days_as_latest") - 1))
        )
        .groupBy(date_add(date, col("age")).alias("transaction_date"))
        .agg(*map(count_active_within, _ACTIVITY_WINDOWS))
    )
    last_day = F.max(when(col("active_1d") > 0, date)).over(Window.partitionBy())
    return (
        fill_gaps(rolling_counts, [], "transaction_date", "day")
        .withColumn("last_day", last_day)
        .filter(date <= col("last_day"))
        .select(
            *rolling_counts.columns,
            percent("active_1d", "active_30d").alias("stickiness_pct"),
        )
    )


def compute_growth_accounting(payments: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers and merchants per month."""
    entity_ids = payments.filter(has_time()).select(
        utc_month("transaction_timestamp").alias("month_start"),
        col("customer_id").alias("customer"),
        when(has_merchant(), col("merchant_id")).alias("merchant"),
    )
    # Null ids are not counted, but are kept so that both entity types cover the same months.
    activity = entity_ids.unpivot(
        "month_start", ["customer", "merchant"], "entity", "id"
    ).distinct()
    last_seen = lag("month_start").over(
        Window.partitionBy("id", "entity").orderBy("month_start")
    )
    gap = col("gap")

    def count_ids_where(condition: Column) -> Column:
        return count(when(condition, col("id")))

    monthly_counts = (
        activity.withColumn("gap", months_apart(last_seen, "month_start"))
        .groupBy("entity", "month_start")
        .agg(
            count("id").alias("active_count"),
            count_ids_where(gap.isNull()).alias("new_count"),
            count_ids_where(gap == 1).alias("retained_count"),
            count_ids_where(gap > 1).alias("returning_count"),
        )
    )
    entity_window = Window.partitionBy("entity").orderBy("month_start")
    lapsed = lag("active_count", default=0).over(entity_window) - col("retained_count")
    return fill_gaps(monthly_counts, ["entity"], "month_start", "month").withColumn(
        "lapsed_count", lapsed
    )


def compute_weekday_hour_profile(payments: DataFrame) -> DataFrame:
    """Compute average volume, peak volume, GMV and failure rate by weekday and hour."""
    date = col("transaction_date")
    global_window = Window.partitionBy()
    weeks_before = floor(datediff(date, F.min(date).over(global_window)) / 7)
    weeks_after = floor(datediff(F.max(date).over(global_window), date) / 7)
    hourly_totals = (
        payments.filter(has_time())
        .groupBy(date, "transaction_hour")
        .agg(
            count("*").alias("rows"),
            status_count(FAILED).alias("failed"),
            status_units(SUCCESS).alias("units"),
        )
        .withColumn("such_weekdays", weeks_before + 1 + weeks_after)
    )
    return hourly_totals.groupBy(
        day_name(date).alias("transaction_day_name"), "transaction_hour"
    ).agg(
        F.sum("rows").alias("payments"),
        percent(F.sum("failed"), F.sum("rows")).alias("failure_rate"),
        from_units(F.sum("units")).alias("gmv"),
        (F.sum("rows") / F.max("such_weekdays")).alias("avg_payments"),
        F.max("rows").alias("peak_payments"),
        min_by(date, struct(-col("rows"), date)).alias("peak_date"),
    )
