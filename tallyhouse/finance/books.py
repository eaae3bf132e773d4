"""Payment version history and version precedence rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from tallyhouse.incremental.transactions import identified_copies
from tallyhouse.operators.dedup import asc_nulls_last
from tallyhouse.plans.silver import dedup_order_through, get_valid_transactions
from tallyhouse.rules import CleansingRules

_DEDUP_ORDER = dedup_order_through("transaction_status")


def build_payment_versions(
    landed: DataFrame, updates: DataFrame, rules: CleansingRules
) -> DataFrame:
    """Clean and union valid landed rows and corrections. Only corrections have an ``update_id``."""
    columns = ["transaction_id", *_DEDUP_ORDER, "ingested_at"]
    corrections = identified_copies(updates, rules).select(*columns, "update_id")
    originals = get_valid_transactions(landed, rules).select(columns)
    return corrections.unionByName(originals, allowMissingColumns=True)


def version_precedence_order() -> list[Column]:
    """Return the sort order: latest correction first, then the silver deduplication order."""
    return [desc_nulls_last("update_id"), *asc_nulls_last(_DEDUP_ORDER)]


def booked_amount() -> Column:
    """Cast the amount to an exact decimal with four decimal places for accounting."""
    return col("amount").cast("decimal(18,4)")
