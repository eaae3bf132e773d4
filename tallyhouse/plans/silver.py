"""Silver layer: standardize values, validate amounts and deduplicate transactions and merchants."""

from collections.abc import Sequence
from datetime import datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim

from tallyhouse import schemas
from tallyhouse.functions.text import (
    normalize_currency,
    normalize_device,
    normalize_method,
    title_case,
)
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.dedup import first_per_key, asc_nulls_last, deduplicate_by_key
from tallyhouse.operators.shaping import enforce_types, with_layer_metadata
from tallyhouse.rules import (
    DEFAULT_RULES,
    MERCHANT_DEFAULTS,
    TRANSACTION_DEFAULTS,
    CleansingRules,
)

# Deduplication keeps the first row per transaction, sorted ascending by these cleaned columns.
TRANSACTION_DEDUP_ORDER = (
    "transaction_timestamp",
    "amount",
    "customer_id",
    "merchant_id",
    "transaction_currency",
    "payment_method",
    "transaction_status",
    "customer_city",
    "device_type",
    "data_source",
    "ingested_at",
)

# Deduplication keeps the first row per merchant, sorted ascending by these raw columns.
MERCHANT_DEDUP_ORDER = (
    "merchant_name",
    "merchant_category",
    "city",
    "merchant_tier",
    "data_source",
    "ingested_at",
)


def has_valid_amount(rules: CleansingRules = DEFAULT_RULES) -> Column:
    """Check that the amount is positive and within the limit. NaN compares above any limit."""
    return (col("amount") > 0) & (col("amount") <= rules.max_amount)


@lru_cache
def _standardized_columns(
    _application: SparkContext, rules: CleansingRules
) -> dict[str, Column]:
    """Build the column expressions once per application to save hundreds of JVM calls per batch."""
    return {
        "transaction_currency": normalize_currency("currency", rules),
        "transaction_timestamp": parse_time(
            col("transaction_timestamp"), rules.time_formats
        ),
        "payment_method": normalize_method("payment_method", rules),
        "transaction_status": title_case("transaction_status"),
        "customer_city": title_case("city"),
        "device_type": normalize_device("device_type", rules),
    }


def standardize_transactions(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Standardize column names, values and types for silver. Extra columns pass through."""
    return (
        enforce_types(bronze, schemas.BRONZE_TRANSACTIONS)
        .withColumns(_standardized_columns(bronze.sparkSession.sparkContext, rules))
        .drop("currency", "city")
        .fillna(TRANSACTION_DEFAULTS)
    )


def get_valid_transactions(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return standardized rows with a valid amount, including duplicates. Supports streaming."""
    return standardize_transactions(bronze, rules).filter(has_valid_amount(rules))


def dedup_order_through(column: str) -> Sequence[str]:
    """Return the prefix of ``TRANSACTION_DEDUP_ORDER`` up to and including ``column``.

    Duplicates that tie on these columns are equal in all of them, so a caller that needs no
    later column gets the same rows without reading, cleaning or shuffling the remaining columns.
    """
    return TRANSACTION_DEDUP_ORDER[: TRANSACTION_DEDUP_ORDER.index(column) + 1]


def deduplicate_transactions(
    df: DataFrame, through: str = TRANSACTION_DEDUP_ORDER[-1]
) -> DataFrame:
    """Deduplicate by transaction id, returning the id and the columns up to ``through``."""
    columns = dedup_order_through(through)
    projected = df.select("transaction_id", *columns)
    return first_per_key(projected, ["transaction_id"], asc_nulls_last(columns))


def clean_transactions(
    bronze: DataFrame,
    run_time: datetime | None = None,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the silver fact table.

    Amounts are validated before deduplication so an invalid row never displaces a valid one.
    """
    valid = get_valid_transactions(bronze, rules).select(
        "transaction_id", *TRANSACTION_DEDUP_ORDER
    )
    deduped = deduplicate_by_key(
        valid, ["transaction_id"], asc_nulls_last(TRANSACTION_DEDUP_ORDER)
    )
    return with_layer_metadata(deduped, "silver", run_time).select(
        schemas.SILVER_TRANSACTIONS.names
    )


def standardize_merchants(bronze: DataFrame) -> DataFrame:
    """Standardize the four merchant attributes. Extra columns pass through."""
    column_exprs = {
        "merchant_name": trim("merchant_name"),
        "merchant_category": title_case("merchant_category"),
        "merchant_city": title_case("city"),
        "merchant_tier": title_case("merchant_tier"),
    }
    return bronze.withColumns(column_exprs).drop("city").fillna(MERCHANT_DEFAULTS)


def clean_merchants(bronze: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build the silver merchant dimension, with one cleaned row per non-null merchant id."""
    with_id = enforce_types(bronze, schemas.BRONZE_MERCHANTS).dropna(
        subset="merchant_id"
    )
    deduped = first_per_key(
        with_id, ["merchant_id"], asc_nulls_last(MERCHANT_DEDUP_ORDER)
    )
    cleaned = standardize_merchants(deduped).withColumn(
        "data_source", lower(trim("data_source"))
    )
    return with_layer_metadata(cleaned, "silver", run_time).select(
        schemas.SILVER_MERCHANTS.names
    )
