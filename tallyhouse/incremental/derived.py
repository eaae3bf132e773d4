"""Aggregates maintained incrementally from the payments table's change feed.

Version *n* of a derived table reflects version *n* of the payments table. A refresh processes
only the missing versions, so it is idempotent and can resume after an interruption.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.money import TOTAL_UNITS_TYPE, from_units, to_units
from tallyhouse.functions.predicates import has_status
from tallyhouse.plans.gold import with_features
from tallyhouse.plans.marts import daily_metrics
from tallyhouse.rules import PENDING, REFUNDED, SUCCESS
from tallyhouse.sources.versioned import SIGN, VersionedTable

_MERCHANT_AMOUNTS = {
    "gmv": SUCCESS,
    "refunded_amount": REFUNDED,
    "pending_amount": PENDING,
}


def refresh_daily_trend(trend: VersionedTable, payments: VersionedTable) -> None:
    """Recompute metrics for the old and new dates of changed payments, deleting empty days."""
    for version in range(trend.next_version(), payments.next_version()):
        if version == 0:
            trend.create(daily_metrics(with_features(payments.read(version))))
            continue
        changed_days = payments.changes(version).select("transaction_date").distinct()
        days = [day for (day,) in changed_days.collect()]
        affected = with_features(
            payments.read(version, around=days).filter(_date_filter(days))
        )
        trend.insert(
            daily_metrics(affected), replacing=trend.read().filter(_date_filter(days))
        )


def _date_filter(days: list[date | None]) -> Column:
    """Build a date predicate that supports pushdown. The IN list has at most one entry per day."""
    literals = ", ".join(f"DATE '{day}'" for day in days if day)
    matches_date = expr(f"transaction_date IN ({literals})") if literals else lit(False)
    return (
        matches_date | col("transaction_date").isNull()
        if None in days
        else matches_date
    )


def refresh_merchant_totals(totals: VersionedTable, payments: VersionedTable) -> None:
    """Upsert merchant totals, adding changed payments' post-images and subtracting pre-images."""
    sign = col(SIGN)
    for version in range(totals.next_version(), payments.next_version()):
        deltas = payments.changes(version).select(
            "merchant_id",
            sign.alias("payments"),
            *(
                when(has_status(status), to_units(col("amount") * sign)).alias(
                    f"{name}_units"
                )
                for name, status in _MERCHANT_AMOUNTS.items()
            ),
        )
        if version > 0:
            deltas = deltas.unionByName(totals.read(matching=deltas))
        unit_columns = [f"{name}_units" for name in _MERCHANT_AMOUNTS]
        totals.put(
            deltas.groupBy("merchant_id").agg(
                F.sum("payments").alias("payments"),
                *(
                    F.sum(name).cast(TOTAL_UNITS_TYPE).alias(name)
                    for name in unit_columns
                ),
            )
        )


def read_merchant_totals(totals: VersionedTable) -> DataFrame:
    """Return settled, refunded and pending amounts for merchants with at least one payment."""
    amounts = (
        from_units(col(f"{name}_units")).alias(name) for name in _MERCHANT_AMOUNTS
    )
    return (
        totals.read()
        .filter(col("payments") > 0)
        .select("merchant_id", "payments", *amounts)
    )
