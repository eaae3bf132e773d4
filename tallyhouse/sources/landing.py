"""Readers for the landing zone, a folder with one Parquet table per raw input."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import LANDED_TABLES

_FEED_LINE_TABLES = {
    "transactions": "transaction_feed_lines",
    "merchants": "merchant_feed_lines",
}


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(LANDED_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_landed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the archived JSON lines of the ``transactions`` or ``merchants`` feed."""
    return read_landed(spark, data_dir, _FEED_LINE_TABLES[feed])
