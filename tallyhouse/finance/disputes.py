"""Dispute, chargeback and confirmed-fraud metrics for payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    lower,
    trim,
    when,
)

from tallyhouse.functions.measures import percent
from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import has_status
from tallyhouse.functions.times import utc_month
from tallyhouse.rules import SUCCESS


def with_dispute_flags(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add ``is_disputed``, ``is_upheld`` and ``is_fraud`` (an upheld fraud claim).

    Disputes are aggregated per transaction before the join to avoid fan-out.
    """
    is_upheld = col("is_upheld")
    flags = {
        "is_disputed": lit(True),
        "is_upheld": bool_or(is_upheld),
        "is_fraud": bool_or(is_upheld & (lower(trim("reason")) == "fraud")),
    }
    dispute_flags = disputes.groupBy("transaction_id").agg(
        *(v.alias(k) for k, v in flags.items())
    )
    return payments.join(dispute_flags, "transaction_id", "left").fillna(
        False, list(flags)
    )


def compute_chargeback_rates(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute dispute and chargeback metrics for successful payments per merchant and month."""
    chargeback_count = count_if("is_upheld")
    chargeback_units = F.sum(when(col("is_upheld"), to_units(col("amount"))))
    return (
        with_dispute_flags(payments.filter(has_status(SUCCESS)), disputes)
        .groupBy("merchant_id", utc_month("transaction_timestamp").alias("month_start"))
        .agg(
            count("*").alias("payments"),
            count_if("is_disputed").alias("disputed"),
            chargeback_count.alias("charged_back"),
            count_if("is_fraud").alias("confirmed_fraud"),
            from_units(chargeback_units).alias("chargeback_amount"),
            percent(chargeback_count, count("*")).alias("chargeback_rate"),
        )
    )


def compute_review_yield(scored: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute review volume, precision and recall at each integer ``anomaly_score`` threshold.

    Returns one row per observed ``min_score``, with the number of payments to review and the
    confirmed fraud among them, also as a percentage of reviews and of all confirmed fraud.
    """
    # Floor the scores before the join: low-cardinality integers add very little to the shuffle.
    banded = scored.select("transaction_id", floor("anomaly_score").alias("min_score"))
    bands = (
        with_dispute_flags(banded, disputes)
        .groupBy("min_score")
        .agg(count("*").alias("payments"), count_if("is_fraud").alias("fraud"))
    )
    # Log-scale scores yield only dozens of bands, so a single-partition window is safe.
    score_window = Window.orderBy(desc("min_score"))
    reviewed, true_positives = (
        F.sum(name).over(score_window) for name in ("payments", "fraud")
    )
    return bands.select(
        "min_score",
        reviewed.alias("reviewed"),
        true_positives.alias("confirmed_fraud"),
        percent(true_positives, reviewed).alias("hit_rate"),
        percent(true_positives, F.sum("fraud").over(Window.partitionBy())).alias(
            "fraud_caught_pct"
        ),
    )
