"""Payment lifecycle metrics: status transitions and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, when

from tallyhouse.functions.measures import percent, total_units
from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import has_status
from tallyhouse.functions.times import DAY, seconds_between
from tallyhouse.incremental.transactions import identified_copies
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.ordered import with_previous
from tallyhouse.rules import DEFAULT_RULES, REFUNDED, SUCCESS, CleansingRules

_KEY = ["transaction_id"]


def count_status_changes(
    payments_df: DataFrame, updates_df: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Count transitions per status pair. ``from_status`` is null for a new payment."""
    columns = ["transaction_id", "transaction_status"]
    df = (
        identified_copies(updates_df, rules)
        .select(*columns, "update_id", "amount")
        .distinct()
    )
    df = with_previous(
        df, _KEY, ["update_id"], col("transaction_status"), "from_status"
    )

    # Join only each payment's first update to the stored status, so join keys stay unique.
    is_first = col("from_status").isNull()
    stored_df = payments_df.select(columns).toDF("transaction_id", "from_status")
    return (
        df.filter(~is_first)
        .unionByName(
            df.filter(is_first).drop("from_status").join(stored_df, _KEY, "left")
        )
        .groupBy("from_status", col("transaction_status").alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("transaction_id").alias("transactions"),
            from_units(total_units()).alias("total_amount"),
        )
    )


def compute_refunds_by_category(
    gold_df: DataFrame, updates_df: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute refund totals and turnaround for successful payments, per merchant category.

    A payment counts as refunded only if its latest update has the refunded status. That
    update's ingestion time is used as the refund time.
    """
    latest_df = first_per_key(
        identified_copies(updates_df, rules), _KEY, [desc("update_id")]
    )
    refunded_at = col("ingested_at").alias("refunded_at")
    refunds_df = latest_df.filter(has_status(REFUNDED)).select(*_KEY, refunded_at)
    seconds_to_refund = seconds_between("transaction_timestamp", "refunded_at")
    reversed_amount = when(col("refunded_at").isNotNull(), col("amount"))
    return (
        gold_df.filter(has_status(SUCCESS))
        .join(refunds_df, _KEY, "left")
        .groupBy("merchant_category")
        .agg(
            count("*").alias("successful_payments"),
            count("refunded_at").alias("refunds"),
            percent(count("refunded_at"), count("*")).alias("refund_rate"),
            from_units(F.sum(to_units(reversed_amount))).alias("reversed_gmv"),
            (avg(seconds_to_refund) / DAY).alias("avg_days_to_refund"),
            (F.max(seconds_to_refund) / DAY).alias("max_days_to_refund"),
        )
    )
