"""Load cleaned payments and merchants from a landing directory without persisting any tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import gold, silver
from tallyhouse.sources.landing import read_landed


def load_payments(
    spark: SparkSession, data_dir: str, through: str = "transaction_status"
) -> DataFrame:
    """Load the silver transactions and add the gold features.

    Only the columns of ``silver.TRANSACTION_DEDUP_ORDER`` up to ``through`` are read. The features
    require the columns up to ``amount``.
    """
    valid_df = silver.get_valid_transactions(
        read_landed(spark, data_dir, "raw_transactions")
    )
    return gold.with_features(silver.deduplicate_transactions(valid_df, through))


def load_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver merchants."""
    return silver.clean_merchants(read_landed(spark, data_dir, "raw_merchants"))


def load_enriched_payments(
    spark: SparkSession, data_dir: str, through: str = "transaction_status"
) -> DataFrame:
    """Load payments with :func:`load_payments` and add merchant attributes."""
    payments = load_payments(spark, data_dir, through)
    return gold.with_merchant_attributes(payments, load_merchants(spark, data_dir))


def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table, for jobs that materialize it before reuse."""
    cleaned = silver.clean_transactions(
        read_landed(spark, data_dir, "raw_transactions")
    )
    return gold.enrich_transactions(cleaned, load_merchants(spark, data_dir))
