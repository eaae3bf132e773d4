"""Helpers for joining results back to full document rows, regardless of their other columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tallyhouse.llm.words import text_or_empty


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null key from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    content_hash = xxhash64(
        text_or_empty("text"), *(col(name).cast("string") for name in extra_cols)
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def deduplicate_by_key(docs_df: DataFrame, key: Column) -> DataFrame:
    """Return each distinct ``key`` with one arbitrary matching row in the struct ``row``."""
    is_first = row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    keyed_df = docs_df.select(key.alias("key"), struct("*").alias("row"))
    return keyed_df.withColumn("is_first", is_first).filter("is_first").drop("is_first")
