"""Payment risk analytics: retries, double charges, card testing and amount outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, struct, when

from tallyhouse.analytics.sessions import (
    merge_partial_sessions,
    build_partial_sessions,
    with_spend,
)
from tallyhouse.functions.predicates import (
    has_customer,
    has_merchant,
    has_status,
    has_time,
    is_purchase,
)
from tallyhouse.functions.times import MINUTE, seconds_between
from tallyhouse.operators.dedup import asc_nulls_last
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import median, with_value_ranks
from tallyhouse.operators.ordered import with_previous
from tallyhouse.rules import FAILED, SUCCESS
from tallyhouse.sources.scratch import materialize

_PURCHASE_KEY = ["customer_id", "merchant_id", "amount"]


def find_payment_recoveries(
    payments: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Match each failed payment to its first successful retry within ``within_seconds``, if any."""
    detail_cols = ["transaction_id", "payment_method", "transaction_timestamp"]
    is_success = has_status(SUCCESS)
    attempts = payments.filter(
        has_status(SUCCESS, FAILED) & has_time() & has_customer() & has_merchant()
    ).select(*_PURCHASE_KEY, *detail_cols, "transaction_status")
    # In descending time order, the nearest preceding success is the earliest one after the failure.
    # Failures sort first on ties, so they never match a success from the same second.
    sort_order = [
        desc("transaction_timestamp"),
        is_success,
        desc_nulls_first("transaction_id"),
    ]
    failures = with_previous(
        attempts,
        _PURCHASE_KEY,
        sort_order,
        when(is_success, struct(*detail_cols)),
        "retry",
    ).filter(~is_success)

    delay = seconds_between(
        "transaction_timestamp", "retry.transaction_timestamp"
    ).cast("long")
    is_recovered = (delay <= within_seconds).eqNullSafe(True)
    return failures.select(
        "transaction_id",
        "payment_method",
        "amount",
        is_recovered.alias("is_recovered"),
        when(is_recovered, col("retry.transaction_id")).alias(
            "recovery_transaction_id"
        ),
        when(is_recovered, col("retry.payment_method")).alias("recovery_method"),
        when(is_recovered, delay).alias("seconds_to_recovery"),
    )


def detect_double_charges(
    payments: DataFrame, within_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Find successful payments repeated within ``within_seconds`` under a different transaction id."""
    match_keys = [*_PURCHASE_KEY, "transaction_currency"]
    order_cols = ["transaction_timestamp", "transaction_id"]
    charges = payments.filter(is_purchase() & has_time()).select(
        *match_keys, *order_cols
    )
    gap = seconds_between(
        "earlier.transaction_timestamp", "transaction_timestamp"
    ).cast("long")
    return (
        with_previous(
            charges,
            match_keys,
            asc_nulls_last(order_cols),
            struct(*order_cols),
            "earlier",
        )
        .filter(gap <= within_seconds)
        .select(
            "transaction_id",
            *_PURCHASE_KEY,
            "transaction_timestamp",
            col("earlier.transaction_id").alias("previous_transaction_id"),
            gap.alias("gap_seconds"),
        )
    )


def detect_card_testing(
    payments: DataFrame,
    max_amount: float = 50,
    gap_seconds: int = 5 * MINUTE,
    min_attempts: int = 5,
) -> DataFrame:
    """Find bursts of low-value payments by one customer, a sign of stolen cards being tested."""
    partial_sessions = build_partial_sessions(
        payments.filter(col("amount") <= max_amount), gap_seconds
    )
    return with_spend(merge_partial_sessions(partial_sessions, gap_seconds)).filter(
        col("payments") >= min_attempts
    )


def detect_amount_outliers(
    payments: DataFrame, min_group_size: int = 20, min_ratio: float = 10
) -> DataFrame:
    """Find payments above ``min_ratio`` times their merchant's median in the same currency."""
    keys = ["merchant_id", "transaction_currency"]
    amounts = materialize(
        payments.filter(has_merchant()).select("transaction_id", *keys, "amount")
    )
    amount_counts = amounts.groupBy(*keys, "amount").agg(count("*").alias("rows"))
    ratio = col("amount") / col("median_amount")
    is_outlier = (ratio > min_ratio) & (F.round(ratio, 6) > min_ratio)
    # Only groups whose maximum amount is an outlier are joined back to the payments.
    outlier_groups = materialize(
        with_value_ranks(amount_counts, keys, "amount")
        .groupBy(keys)
        .agg(
            F.sum("rows").alias("group_payments"),
            median("amount").alias("median_amount"),
            F.max("amount").alias("amount"),
        )
        .filter((col("group_payments") >= min_group_size) & is_outlier)
        .drop("amount")
    )
    candidates = lookup_join(amounts, outlier_groups, keys, "transaction_id", "inner")
    return candidates.filter(is_outlier).withColumn("amount_ratio", ratio)
