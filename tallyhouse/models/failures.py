"""Payment failure prediction from features available when the payment is initiated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    log,
    log2,
    rint,
    zeroifnull,
)

from tallyhouse.functions.predicates import has_status, has_time
from tallyhouse.models.learning import holdout_start_date, with_predicted_probability
from tallyhouse.operators.joins import lookup_join
from tallyhouse.rules import FAILED, SUCCESS
from tallyhouse.sources.scratch import materialize

_CONTEXT_FEATURES = [
    "payment_method",
    "device_type",
    "time_segment",
    "merchant_category",
]
# Pseudo-count that smooths each merchant's failure rate towards the overall rate.
_PRIOR_PAYMENTS = 30


def failure_probabilities(gold: DataFrame, test_days: int = 90) -> DataFrame:
    """Score payments in the last ``test_days`` with a model trained on all earlier payments."""
    attempts = materialize(
        gold.filter(has_time() & has_status(SUCCESS, FAILED)).select(
            "transaction_id",
            "transaction_date",
            "merchant_id",
            *_CONTEXT_FEATURES,
            floor(log2("amount")).cast("string").alias("amount_band"),
            has_status(FAILED).alias("is_failed"),
        )
    )
    is_training = col("transaction_date") < holdout_start_date(attempts, test_days)
    merchant_stats = materialize(
        attempts.filter(is_training)
        .groupBy("merchant_id")
        .agg(count("*").alias("seen"), count_if("is_failed").alias("failed"))
    )
    num_attempts, num_failed = (
        merchant_stats.agg(F.sum("seen"), F.sum("failed")).fillna(0).first()
    )
    overall_rate = (num_failed + 1) / (num_attempts + 2)

    def with_merchant_risk(df: DataFrame, total: Column, failed: Column) -> DataFrame:
        smoothed_rate = (failed + _PRIOR_PAYMENTS * overall_rate) / (
            total + _PRIOR_PAYMENTS
        )
        risk = rint(zeroifnull(log(smoothed_rate / overall_rate)) * 5) / 5
        joined = lookup_join(df, merchant_stats, ["merchant_id"], "transaction_id")
        return joined.withColumn("merchant_risk", risk)

    # Avoid target leakage: as with test rows, exclude a training row's label from merchant stats.
    total = col("seen")
    failed = col("failed")
    own_label = col("is_failed").cast("int")
    scored = with_predicted_probability(
        unseen=with_merchant_risk(attempts.filter(~is_training), total, failed),
        training=with_merchant_risk(
            attempts.filter(is_training), total - 1, failed - own_label
        ),
        features=[*_CONTEXT_FEATURES, "amount_band", "merchant_risk"],
        label="is_failed",
        name="failure_probability",
    )
    return scored.select("transaction_id", "is_failed", "failure_probability")
