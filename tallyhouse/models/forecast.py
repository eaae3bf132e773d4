"""Daily volume forecasts per payment method, using a linear trend with multiplicative seasonality.

Payments are reduced to daily counts in a single aggregation. All later steps use those counts, so
their size depends on the date range rather than the number of payments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.predicates import has_time
from tallyhouse.models.learning import holdout_start_date
from tallyhouse.operators.calendars import fill_gaps
from tallyhouse.sources.scratch import materialize

# Spending is higher on the first days of a month, after payday.
_PAYDAY_DAYS = 4
# Days above this multiple of their expected volume are outliers, unrepresentative of other days.
_PEAK_RATIO = 2.0


def forecast_volumes(payments: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` from all earlier dates, returning forecast and actuals."""
    daily_counts = materialize(
        payments.filter(has_time())
        .groupBy("payment_method", "transaction_date")
        .agg(count("*").alias("actual_payments"))
    )
    cutoff = holdout_start_date(daily_counts, horizon_days)
    offset = datediff("transaction_date", cutoff)
    history = fill_gaps(
        daily_counts.filter(offset < 0),
        ["payment_method"],
        "transaction_date",
        "day",
        cutoff - 1,
    )
    calendar = materialize(_seasonal_calendar(history))

    deseasonalized = try_divide("actual_payments", "index")
    trends = (
        history.join(calendar, "transaction_date")
        .withColumn("adjusted", when(~col("is_peak"), deseasonalized))
        .groupBy("payment_method")
        .agg(
            coalesce(regr_intercept("adjusted", offset), avg("adjusted")).alias(
                "level"
            ),
            zeroifnull(regr_slope("adjusted", offset)).alias("slope"),
        )
    )
    forecast = (col("level") + col("slope") * offset) * coalesce("index", lit(1.0))
    return (
        trends.withColumn("step", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("transaction_date", date_add(cutoff, col("step")))
        .withColumn("season", _season())
        .join(calendar.select("season", "index").distinct(), "season", "left")
        .join(daily_counts, ["payment_method", "transaction_date"], "left")
        .select(
            "payment_method",
            "transaction_date",
            zeroifnull("actual_payments").alias("actual_payments"),
            greatest(forecast, lit(0.0)).alias("forecast_payments"),
        )
    )


def _season() -> Column:
    is_after_payday = dayofmonth("transaction_date") <= _PAYDAY_DAYS
    return weekday("transaction_date") + 7 * is_after_payday.cast("int")


def _seasonal_calendar(history: DataFrame) -> DataFrame:
    """Return each historical date with its seasonal ``index``, pooled across payment methods."""
    centered_window = Window.orderBy("transaction_date").rowsBetween(-14, 13)
    ratio = col("ratio")
    capped = when(ratio > _PEAK_RATIO, _PEAK_RATIO).otherwise(ratio)
    return (
        history.groupBy("transaction_date")
        .agg(F.sum("actual_payments").alias("total"), _season().alias("season"))
        .withColumn("ratio", try_divide("total", avg("total").over(centered_window)))
        .withColumn("index", avg(capped).over(Window.partitionBy("season")))
        .withColumn("is_peak", (ratio > _PEAK_RATIO * col("index")).eqNullSafe(True))
    )
