"""Approximate aggregates from bounded-size, mergeable sketches, for when exact ones cost too much."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.predicates import has_customer, has_time

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERIOD_TYPES = ["month", "quarter", "year"]


def _distinct_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which are valid ids here.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def estimate_daily_actives(payments: DataFrame) -> DataFrame:
    """Return exact transaction counts and approximate distinct customers and merchants per day."""
    return payments.groupBy("transaction_date").agg(
        count("transaction_id").alias("daily_transactions"),
        hll_sketch_estimate(_distinct_sketch("customer_id")).alias("approx_customers"),
        hll_sketch_estimate(_distinct_sketch("merchant_id")).alias("approx_merchants"),
    )


def build_daily_reach_sketches(enriched_payments: DataFrame) -> DataFrame:
    """Compute a payment count and an HLL sketch of customer ids per category and day."""
    return (
        enriched_payments.filter(has_time() & has_customer())
        .groupBy("merchant_category", "transaction_date")
        .agg(
            count("*").alias("payments"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per category by month, quarter and year."""
    period_starts = array(
        *(trunc("transaction_date", period) for period in _PERIOD_TYPES)
    )
    periods = explode(map_from_arrays(lit(_PERIOD_TYPES), period_starts))
    return (
        daily_sketches.select("*", periods.alias("period_type", "period_start"))
        .groupBy("merchant_category", "period_type", "period_start")
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_amount_percentiles(enriched_payments: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate amount percentiles by category, method and currency."""
    estimates = percentile_approx(
        "amount", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return enriched_payments.groupBy(
        "merchant_category", "payment_method", "transaction_currency"
    ).agg(
        count("*").alias("payments"),
        F.min("amount").alias("min_amount"),
        *(estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        F.max("amount").alias("max_amount"),
    )


def find_heavy_hitter_merchants(
    raw_transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find merchants that account for at least ``min_share`` of the raw rows with a merchant id.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second scan counts only those, so shuffle size does not grow with merchant cardinality.
    """
    merchant_ids = raw_transactions.select("merchant_id").dropna()
    candidates = merchant_ids.freqItems(["merchant_id"], support=min_share / 2)
    candidates = candidates.select(
        explode("merchant_id_freqItems").alias("merchant_id")
    )
    return (
        merchant_ids.join(broadcast(candidates), "merchant_id", "left_semi")
        .groupBy("merchant_id")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", merchant_ids.agg(count("*")).scalar())
        .filter(try_divide("approx_rows", "total_rows") >= min_share)
    )
