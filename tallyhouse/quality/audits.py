"""Load audits: row and amount reconciliation, unmatched records and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, trim, upper, when

from tallyhouse.functions.measures import gmv, percent, status_units, total_units
from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import (
    has_category,
    has_customer,
    has_merchant,
    has_status,
    has_time,
)
from tallyhouse.functions.text import band_label
from tallyhouse.functions.times import DAY, HOUR, WEEK, seconds_between, utc_date
from tallyhouse.operators.joins import null_safe_join, lookup_join
from tallyhouse.plans.silver import has_valid_amount
from tallyhouse.rules import (
    DEFAULT_RULES,
    MEASURED_STATUSES,
    OTHER_METHOD,
    SUCCESS,
    UNKNOWN_DEVICE,
    CleansingRules,
)

# Delay bands by inclusive upper bound in seconds.
_DELAY_BANDS = {"hour": HOUR, "day": DAY, "week": WEEK}


def reconcile_loads(
    bronze: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Break down bronze rows into invalid, duplicate and kept counts per load date and source."""
    group_keys = [utc_date("ingested_at").alias("load_date"), "data_source"]
    is_valid = has_valid_amount(rules)
    bronze_totals = bronze.groupBy(group_keys).agg(
        count("*").alias("rows_landed"),
        count_if(is_valid).alias("valid_rows"),
        F.sum(to_units(when(is_valid, col("amount")))).alias("valid_units"),
    )
    merchant_lookup = merchants.select("merchant_id", lit(True).alias("is_listed"))
    silver_totals = (
        lookup_join(transactions, merchant_lookup, ["merchant_id"], "transaction_id")
        .groupBy(group_keys)
        .agg(
            count("*").alias("kept_rows"),
            total_units().alias("kept_units"),
            count_if(~has_time()).alias("untimed_rows"),
            count_if(col("is_listed").isNull()).alias("unmatched_rows"),
        )
    )
    joined = null_safe_join(
        bronze_totals, silver_totals, ["load_date", "data_source"], "left"
    ).fillna(0)
    return joined.select(
        "load_date",
        "data_source",
        "rows_landed",
        (col("rows_landed") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - col("kept_rows")).alias("duplicate_rows"),
        "kept_rows",
        from_units(col("kept_units")).alias("kept_amount"),
        from_units(col("valid_units") - col("kept_units")).alias("duplicate_amount"),
        "untimed_rows",
        "unmatched_rows",
    )


def find_orphan_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Find merchant ids that have payments but no master record, and suggest a match.

    The suggestion is a master id that differs only in case and leading or trailing spaces.
    """
    merchant_totals = payments.groupBy("merchant_id").agg(
        count("*").alias("payments"),
        gmv().alias("gmv"),
        F.min("transaction_timestamp").alias("first_payment_at"),
        F.max("transaction_timestamp").alias("last_payment_at"),
    )
    normalized_id = upper(trim("merchant_id"))
    suggestions = merchants.groupBy(normalized_id.alias("plain_id")).agg(
        F.min("merchant_id").alias("suggested_merchant_id")
    )
    return (
        merchant_totals.join(merchants, "merchant_id", "left_anti")
        .withColumn("plain_id", normalized_id)
        .join(suggestions, "plain_id", "left")
        .drop("plain_id")
    )


def arrival_delays(transactions: DataFrame) -> DataFrame:
    """Summarize payments by source and delay band, from event time to ingestion time."""
    delay = seconds_between("transaction_timestamp", "ingested_at")
    band = (
        when(delay.isNull(), "unknown")
        .when(delay < 0, "early")
        .otherwise(band_label(delay, _DELAY_BANDS, "later"))
    )
    source_total = F.sum(count("*")).over(Window.partitionBy("data_source"))
    return transactions.groupBy("data_source", band.alias("delay_band")).agg(
        count("*").alias("payments"),
        gmv().alias("gmv"),
        percent(count("*"), source_total).alias("share_pct"),
        floor(F.max(delay)).alias("max_delay_seconds"),
    )


def remaining_issues(
    gold: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return payment count and GMV per source for each quality issue left after cleansing."""
    issues = {
        "no_customer": ~has_customer(),
        "no_merchant": ~has_merchant(),
        "no_category": ~has_category(),
        "no_time": ~has_time(),
        "time_after_landing": col("transaction_timestamp") > col("ingested_at"),
        "unknown_currency": ~col("transaction_currency")
        .isin(*rules.currencies)
        .eqNullSafe(True),
        "unknown_method": col("payment_method") == OTHER_METHOD,
        "unknown_device": col("device_type") == UNKNOWN_DEVICE,
        "other_status": ~has_status(*MEASURED_STATUSES),
    }
    combinations = (
        gold.withColumns(issues)
        .groupBy("data_source", *issues)
        .agg(count("*").alias("rows"), status_units(SUCCESS).alias("units"))
    )
    affected_count = F.sum(when(col("applies"), col("rows")).otherwise(0))
    return (
        combinations.unpivot(
            ["data_source", "rows", "units"], list(issues), "issue", "applies"
        )
        .groupBy("data_source", "issue")
        .agg(
            affected_count.alias("payments"),
            percent(affected_count, F.sum("rows")).alias("share_pct"),
            from_units(F.sum(when(col("applies"), col("units")))).alias("gmv"),
        )
    )
