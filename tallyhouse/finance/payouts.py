"""Weekly merchant settlement, net of refunds and chargebacks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, least, lit, trunc, when

from tallyhouse.finance.books import (
    version_precedence_order,
    booked_amount,
    build_payment_versions,
)
from tallyhouse.functions.predicates import has_merchant, has_status, has_time
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.rules import DEFAULT_RULES, REFUNDED, SUCCESS, CleansingRules

_ACCOUNT_KEY = ["merchant_id", "transaction_currency"]


def compute_weekly_payouts(
    landed: DataFrame,
    updates: DataFrame,
    disputes: DataFrame,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``credits``, ``debits``, ``payout`` and ``debt`` per merchant, currency and week.

    A sale is credited at its transaction time. A reversed sale is debited once, at the earlier of
    its refund and chargeback, but never before the sale. A week that ends with a negative balance
    has no payout and carries its debt forward.

    No iteration over weeks is needed: an account's cumulative payout is the running maximum of
    its balance, floored at zero, and its debt is that value minus the current balance.
    """
    is_credit = col("is_credit")
    weekly = (
        _get_latest_sales(build_payment_versions(landed, updates, rules), disputes)
        .selectExpr(
            "*", "stack(2, sold_at, true, debited_at, false) AS (booked_at, is_credit)"
        )
        .dropna(subset="booked_at")
        .groupBy(
            *_ACCOUNT_KEY, trunc(utc_date("booked_at"), "week").alias("week_start")
        )
        .agg(
            _sum_amount_if(is_credit).alias("credits"),
            _sum_amount_if(~is_credit).alias("debits"),
        )
    )
    running_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("week_start")
    balance = col("balance")
    total_paid = col("paid")
    metrics = {
        "credits": col("credits"),
        "debits": col("debits"),
        "payout": total_paid - lag(total_paid, default=0).over(running_window),
        "debt": total_paid - balance,
    }
    return (
        weekly.withColumn(
            "balance", F.sum(col("credits") - col("debits")).over(running_window)
        )
        .withColumn("paid", greatest(F.max(balance).over(running_window), lit(0)))
        .select(
            *_ACCOUNT_KEY,
            "week_start",
            *(v.cast("double").alias(k) for k, v in metrics.items())
        )
    )


def _sum_amount_if(condition: Column) -> Column:
    return F.sum(when(condition, booked_amount()).otherwise(0))


def _get_latest_sales(versions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the latest version of each sale, with ``debited_at`` set if it was reversed."""
    chargebacks = (
        disputes.filter("is_upheld")
        .groupBy("transaction_id")
        .agg(F.min("decided_at").alias("charged_back_at"))
    )
    sold_at = col("transaction_timestamp")
    corrected_at = when(col("update_id").isNotNull(), col("ingested_at"))
    refunded_at = when(has_status(REFUNDED), coalesce(corrected_at, sold_at))
    reversed_at = least(refunded_at, "charged_back_at")
    debited_at = when(reversed_at.isNotNull(), greatest(reversed_at, sold_at))
    return (
        first_per_key(versions, ["transaction_id"], version_precedence_order())
        .filter(has_status(SUCCESS, REFUNDED) & has_time() & has_merchant())
        .join(chargebacks, "transaction_id", "left")
        .select(
            *_ACCOUNT_KEY,
            "amount",
            sold_at.alias("sold_at"),
            debited_at.alias("debited_at")
        )
    )
