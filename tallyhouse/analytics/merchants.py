"""Merchant rankings, growth and health metrics. Payments are aggregated before any join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.measures import (
    gmv,
    percent,
    status_count,
    status_units,
    total_units,
)
from tallyhouse.functions.money import round_for_ranking, from_units
from tallyhouse.functions.predicates import (
    has_customer,
    has_merchant,
    has_status,
    has_time,
)
from tallyhouse.functions.times import utc_month
from tallyhouse.operators.calendars import fill_gaps
from tallyhouse.operators.joins import null_safe_join, lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.plans.gold import enrich_merchant_totals
from tallyhouse.rules import FAILED, REFUNDED, SUCCESS
from tallyhouse.sources.scratch import materialize


def get_top_merchants_by_category(
    payments: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by GMV in each category, with their share of category GMV."""
    merchant_gmv = payments.filter(has_merchant()).groupBy("merchant_id")
    merchant_gmv = merchant_gmv.agg(
        status_units(SUCCESS).alias("units"), gmv().alias("gmv")
    )
    merchant_gmv = materialize(enrich_merchant_totals(merchant_gmv, merchants))
    category_gmv = merchant_gmv.groupBy("merchant_category").agg(
        from_units(F.sum("units")).alias("total")
    )
    rank_window = Window.partitionBy("merchant_category").orderBy(
        round_for_ranking("gmv").desc(), "merchant_id"
    )
    # Spark applies this limit before the shuffle too, so no task receives a whole category.
    top_merchants = merchant_gmv.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    return top_merchants.join(category_gmv, "merchant_category").select(
        "merchant_category",
        "position",
        "merchant_id",
        "merchant_name",
        "gmv",
        percent("gmv", "total").alias("category_share_pct"),
    )


def compute_gmv_concentration(payments: DataFrame) -> DataFrame:
    """Rank merchants by GMV, with their individual and cumulative shares of the total."""
    merchant_gmv = (
        payments.filter(has_status(SUCCESS) & has_merchant())
        .groupBy("merchant_id")
        .agg(
            total_units().alias("units"), gmv().alias("gmv"), lit(1).alias("merchants")
        )
    )
    sort_order = [round_for_ranking("gmv").desc(), "merchant_id"]
    total_gmv = from_units(col("total_units"))
    return with_running_totals(
        merchant_gmv, [], sort_order, ["merchants", "units"]
    ).select(
        "merchant_id",
        "gmv",
        col("running_merchants").alias("position"),
        percent("gmv", total_gmv).alias("share_pct"),
        percent(from_units(col("running_units")), total_gmv).alias(
            "cumulative_share_pct"
        ),
    )


def compute_monthly_growth(payments: DataFrame) -> DataFrame:
    """Compute monthly GMV, growth and cumulative GMV per merchant, including inactive months."""
    monthly_totals = (
        payments.filter(has_time())
        .groupBy("merchant_id", utc_month("transaction_timestamp").alias("month_start"))
        .agg(count("*").alias("payments"), status_units(SUCCESS).alias("units"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("month_start")
    month_gmv = from_units(col("units"))
    previous_gmv = lag(month_gmv).over(merchant_window)
    return fill_gaps(monthly_totals, ["merchant_id"], "month_start", "month").select(
        "merchant_id",
        "month_start",
        "payments",
        month_gmv.alias("gmv"),
        previous_gmv.alias("previous_gmv"),
        try_divide(month_gmv, previous_gmv).alias("growth_ratio"),
        from_units(F.sum("units").over(merchant_window)).alias("cumulative_gmv"),
    )


def find_failure_rate_outliers(
    payments: DataFrame,
    merchants: DataFrame,
    min_payments: int = 30,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find merchants with a significantly higher failure rate than their category peers."""
    merchant_counts = payments.filter(has_merchant()).groupBy("merchant_id")
    merchant_counts = merchant_counts.agg(
        count("*").alias("payments"), status_count(FAILED).alias("failed")
    )
    merchant_counts = materialize(
        enrich_merchant_totals(merchant_counts, merchants).select(
            "merchant_id", "merchant_category", "payments", "failed"
        )
    )
    category_counts = merchant_counts.groupBy("merchant_category").agg(
        F.sum("payments").alias("category_payments"),
        F.sum("failed").alias("category_failed"),
    )
    total, failed = col("payments"), col("failed")
    peer_rate = try_divide(
        col("category_failed") - failed, col("category_payments") - total
    )
    # If peers never or always fail, the z-score is null and the merchant is filtered out.
    z_score = try_divide(
        failed - total * peer_rate, sqrt(total * peer_rate * (1 - peer_rate))
    )
    eligible_merchants = merchant_counts.filter(total >= min_payments)
    return (
        lookup_join(
            eligible_merchants, category_counts, ["merchant_category"], "merchant_id"
        )
        .select(
            *merchant_counts.columns,
            percent(failed, total).alias("failure_rate"),
            (peer_rate * 100).alias("peer_failure_rate"),
            z_score.alias("z_score"),
        )
        .filter(F.round("z_score", 6) >= min_z_score)
    )


def find_dormant_merchants(
    payments: DataFrame, merchants: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Find listed merchants with no payment in the ``idle_days`` up to the latest date in the data."""
    activity = materialize(
        payments.groupBy("merchant_id").agg(
            count("*").alias("payments"),
            gmv().alias("gmv"),
            F.max("transaction_date").alias("last_payment_date"),
        )
    )
    as_of_date = activity.agg(F.max("last_payment_date")).scalar()
    return (
        merchants.join(activity, "merchant_id", "left")
        .fillna(0, subset=["payments", "gmv"])
        .select(
            "merchant_id",
            "merchant_name",
            "merchant_tier",
            when(col("payments") == 0, "never_active")
            .otherwise("dormant")
            .alias("state"),
            "payments",
            "gmv",
            "last_payment_date",
            datediff(as_of_date, "last_payment_date").alias("idle_days"),
        )
        .filter(col("idle_days").isNull() | (col("idle_days") >= idle_days))
    )


def compute_city_rollup(enriched_payments: DataFrame) -> DataFrame:
    """Roll up volume, GMV, refunds and distinct counts by merchant city, category and tier."""
    levels = ["merchant_city", "merchant_category", "merchant_tier"]
    # Each merchant belongs to one group per rollup depth, so only customers need a distinct count.
    merchant_totals = enriched_payments.groupBy(*levels, "merchant_id").agg(
        count("*").alias("payments"),
        status_units(SUCCESS).alias("gmv_units"),
        status_units(REFUNDED).alias("refunded_units"),
    )
    rollup_totals = merchant_totals.rollup(levels).agg(
        _depth(levels).alias("depth"),
        F.sum("payments").alias("payments"),
        from_units(F.sum("gmv_units")).alias("gmv"),
        from_units(F.sum("refunded_units")).alias("refunded_amount"),
        count("merchant_id").alias("unique_merchants"),
    )
    customer_counts = _count_customers_by_level(enriched_payments, levels)
    measures = [
        "payments",
        "gmv",
        "refunded_amount",
        "unique_customers",
        "unique_merchants",
    ]
    joined = null_safe_join(rollup_totals, customer_counts, ["depth", *levels], "left")
    return joined.fillna(0, "unique_customers").select("depth", *levels, *measures)


def _depth(levels: Sequence[str]) -> Column:
    return len(levels) - bit_count(grouping_id())


def _count_customers_by_level(
    enriched_payments: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Count distinct customers at each rollup depth without replicating the payments per depth.

    Each customer's groups are sorted, and a row is flagged as a first occurrence at a depth if any
    level up to that depth differs from the previous row. Summing the flags gives distinct counts.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(*levels)
    is_new = [row_number().over(customer_window) == 1]
    for level in levels:
        is_new.append(is_new[-1] | (col(level) != lag(level).over(customer_window)))
    customer_groups = (
        enriched_payments.filter(has_customer())
        .select("customer_id", *levels)
        .distinct()
    )
    flag_cols = {f"is_new_{depth}": flag for depth, flag in enumerate(is_new)}
    customer_count = get(array(*map(count_if, flag_cols)), _depth(levels))
    return (
        customer_groups.withColumns(flag_cols)
        .rollup(*levels)
        .agg(_depth(levels).alias("depth"), customer_count.alias("unique_customers"))
    )
