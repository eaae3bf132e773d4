"""Shared predicates on cleaned payments."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.rules import SUCCESS, UNKNOWN_CATEGORY, UNKNOWN_MERCHANT


def has_status(*statuses: str) -> Column:
    """Check whether the cleaned status is one of ``statuses``."""
    return col("transaction_status").isin(*statuses)


def has_time() -> Column:
    """Check whether the payment's timestamp was parsed successfully."""
    return col("transaction_timestamp").isNotNull()


def has_customer() -> Column:
    """Check whether the payment has a customer ID."""
    return col("customer_id").isNotNull()


def has_merchant() -> Column:
    """Check whether the payment has a merchant ID, which need not be in the merchant master."""
    return col("merchant_id") != UNKNOWN_MERCHANT


def has_category() -> Column:
    """Check whether the merchant category is neither unknown nor empty."""
    return ~col("merchant_category").isin(UNKNOWN_CATEGORY, "")


def is_purchase() -> Column:
    """Check whether the payment succeeded and has both a customer ID and a merchant ID."""
    return has_status(SUCCESS) & has_customer() & has_merchant()


def is_outage(failed_count: Column, payment_count: Column) -> Column:
    """Check whether a period has at least three failures and a failure rate of at least 50%."""
    return (failed_count >= 3) & (failed_count * 2 >= payment_count)
