"""Datasets for the dashboard's cards and charts, each computed from a single mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, trunc, try_divide, when

from tallyhouse.functions.measures import percent
from tallyhouse.functions.money import round_for_ranking, sum_of_totals

_KPI_COLUMNS = (
    "total_transactions",
    "total_gmv",
    "overall_success_rate",
    "active_customers",
    "active_merchants",
)


def _rank_bars(df: DataFrame, metric: Column, label_col: str) -> DataFrame:
    """Rank rows by ``metric`` descending. With one row per label, a single partition is enough."""
    position = row_number().over(Window.orderBy(metric.desc_nulls_last(), label_col))
    return df.withColumn("position", position).orderBy("position")


def _volume_by(payment_behavior: DataFrame, group_col: str) -> DataFrame:
    return payment_behavior.groupBy(group_col).agg(
        F.sum("transaction_count").alias("transactions")
    )


def kpi_cards(executive_kpis: DataFrame) -> DataFrame:
    """Unpivot the five headline KPIs into one row each."""
    kpis = executive_kpis.select(*(col(name).cast("double") for name in _KPI_COLUMNS))
    return kpis.unpivot([], list(_KPI_COLUMNS), "kpi", "kpi_value")


def monthly_trend(daily_trend: DataFrame) -> DataFrame:
    """Return the transaction count per calendar month."""
    month = trunc("transaction_date", "month").alias("month_start")
    return daily_trend.groupBy(month).agg(
        F.sum("daily_transactions").alias("transactions")
    )


def payment_methods(payment_behavior: DataFrame) -> DataFrame:
    """Rank payment methods by transaction count."""
    volumes = _volume_by(payment_behavior, "payment_method")
    return _rank_bars(volumes, col("transactions"), "payment_method")


def segment_failures(payment_behavior: DataFrame) -> DataFrame:
    """Rank time segments by summed failure rate.

    The chart sums the rates across payment methods, so the result can exceed 100. The
    volume-weighted rate is returned alongside the sum.
    """
    rate = col("failure_rate")
    weight = when(rate.isNotNull(), col("transaction_count"))
    rates = payment_behavior.groupBy("time_segment").agg(
        F.sum(rate).alias("failure_rate_sum"),
        try_divide(F.sum(rate * weight), F.sum(weight)).alias("failure_rate_weighted"),
    )
    return _rank_bars(rates, F.round("failure_rate_sum", 6), "time_segment")


def top_categories(merchant_performance: DataFrame) -> DataFrame:
    """Rank all merchant categories by GMV."""
    totals = merchant_performance.groupBy("merchant_category").agg(
        sum_of_totals(col("total_gross_merchandise_value")).alias("gmv")
    )
    return _rank_bars(totals, round_for_ranking("gmv"), "merchant_category")


def segment_volume(payment_behavior: DataFrame) -> DataFrame:
    """Return the transaction count and share for each of the four time segments."""
    grand_total = F.sum("transactions").over(Window.partitionBy())
    volumes = _volume_by(payment_behavior, "time_segment")
    return volumes.withColumn("share_pct", percent("transactions", grand_total))
