"""Gold layer: enrich cleaned payments with merchant attributes and time and amount features."""

from datetime import datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, quarter, weekofyear, year

from tallyhouse import schemas
from tallyhouse.functions import times
from tallyhouse.functions.text import band_label
from tallyhouse.operators.joins import fits_broadcast, lookup_join, semi_join
from tallyhouse.operators.shaping import with_layer_metadata
from tallyhouse.rules import (
    AMOUNT_BUCKETS,
    MERCHANT_DEFAULTS,
    OVERSIZE_BUCKET,
    PEAK_SEGMENTS,
)


def with_merchant_attributes(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add name, category, city and tier. Unmatched merchants keep their ID and get defaults."""
    dimension = merchants.select(schemas.MERCHANT.names)
    joined = lookup_join(
        payments, dimension, ["merchant_id"], spread_by="transaction_id"
    )
    return joined.fillna(MERCHANT_DEFAULTS)


def enrich_merchant_totals(totals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the same attributes as :func:`with_merchant_attributes` to per-merchant totals.

    With one row per merchant, the join needs no skew handling.
    """
    dimension = merchants.select(schemas.MERCHANT.names)
    return totals.join(dimension, "merchant_id", "left").fillna(MERCHANT_DEFAULTS)


def prune_merchants_for_batch(batch: DataFrame, merchants: DataFrame) -> DataFrame:
    """Filter the dimension to the merchants in a small ``batch``, unless it can be broadcast."""
    if fits_broadcast(merchants):
        return merchants
    return semi_join(merchants, batch, ["merchant_id"])


@lru_cache
def _feature_columns(_application: SparkContext) -> dict[str, Column]:
    """Build the feature column expressions.

    Cached per application, as building them takes hundreds of JVM calls and every batch needs them.
    """
    date = times.utc_date("transaction_timestamp")
    hour = times.utc_hour("transaction_timestamp")
    segment = times.time_segment(hour)
    return {
        "transaction_date": date,
        "transaction_hour": hour,
        "transaction_day_name": times.day_name(date),
        "transaction_month": month(date),
        "transaction_quarter": quarter(date),
        "transaction_year": year(date),
        "transaction_week_of_year": weekofyear(date),
        "is_weekend": times.is_weekend(date),
        "time_segment": segment,
        "is_peak_hour": segment.isin(*PEAK_SEGMENTS),
        "amount_bucket": band_label(col("amount"), AMOUNT_BUCKETS, OVERSIZE_BUCKET),
    }


def with_features(payments: DataFrame) -> DataFrame:
    """Add UTC date parts, the time segment, the peak-hour flag and the amount bucket."""
    return payments.withColumns(_feature_columns(payments.sparkSession.sparkContext))


def enrich_transactions(
    transactions: DataFrame, merchants: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the gold table, with exactly one row per row of the silver ``transactions``."""
    enriched = with_features(with_merchant_attributes(transactions, merchants))
    return with_layer_metadata(enriched, "gold", run_time).select(
        schemas.GOLD_TRANSACTIONS.names
    )
