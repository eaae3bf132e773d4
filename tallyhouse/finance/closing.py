"""Month-end closes: point-in-time monthly totals and their later adjustments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.finance.books import (
    version_precedence_order,
    booked_amount,
    build_payment_versions,
)
from tallyhouse.functions.predicates import has_status
from tallyhouse.functions.times import utc_month
from tallyhouse.operators.calendars import fill_gaps
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.rules import DEFAULT_RULES, SUCCESS, CleansingRules


def compute_monthly_closes(
    landed: DataFrame, updates: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute payment count, GMV and their deltas per ``payment_month`` and ``close_month``.

    A close includes only rows ingested by the end of its month, so it is immutable. A payment
    month appears while it has payments, and once more if its count drops to zero.

    Totals are not recomputed for each close. A payment version is added when ingested and
    retracted when superseded, so one pass yields all deltas and the closes are their running sums.
    """
    ingest_times = landed.select("ingested_at").union(updates.select("ingested_at"))
    last_close = lit(ingest_times.agg(utc_month(F.max("ingested_at"))).first()[0]).cast(
        "date"
    )
    deltas = _compute_close_deltas(build_payment_versions(landed, updates, rules))
    running_window = Window.partitionBy("payment_month").orderBy("close_month")
    return (
        fill_gaps(deltas, ["payment_month"], "close_month", "month", through=last_close)
        .select(
            "close_month",
            "payment_month",
            F.sum("payments_change").over(running_window).alias("payments"),
            F.sum("gmv_change").over(running_window).cast("double").alias("gmv"),
            "payments_change",
            col("gmv_change").cast("double"),
        )
        .filter("payments > 0 OR payments_change < 0")
    )


def _compute_close_deltas(versions: DataFrame) -> DataFrame:
    # Deduplicate to one version per month first, bounding rows per ID by the number of closes.
    monthly_versions = first_per_key(
        versions.withColumn("enters", utc_month("ingested_at")),
        ["transaction_id", "enters"],
        version_precedence_order(),
    )
    higher_precedence_window = (
        Window.partitionBy("transaction_id")
        .orderBy(*version_precedence_order(), "enters")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    settled_amount = when(has_status(SUCCESS), booked_amount()).otherwise(0)
    sign = col("sign")
    return (
        monthly_versions.withColumn(
            "leaves", F.min("enters").over(higher_precedence_window)
        )
        .filter("leaves IS NULL OR enters < leaves")
        .groupBy(
            "enters",
            "leaves",
            utc_month("transaction_timestamp").alias("payment_month"),
        )
        .agg(count("*").alias("payments"), F.sum(settled_amount).alias("gmv"))
        .selectExpr("*", "stack(2, enters, 1, leaves, -1) AS (close_month, sign)")
        .dropna(subset="close_month")
        .groupBy("payment_month", "close_month")
        .agg(
            F.sum(sign * col("payments")).alias("payments_change"),
            F.sum(sign * col("gmv")).alias("gmv_change"),
        )
    )
