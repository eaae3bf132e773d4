"""Deterministic deduplication by key."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyhouse.operators.joins import bloom_split, fits_broadcast


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``. Null keys form their own group.

    Spark applies the ``row_number`` limit both before and after the shuffle, so each task shuffles
    at most ``limit`` rows per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], other_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may recur in ``df`` or ``other_df``, and unique rows.

    Only key hashes are shuffled. ``df`` is scanned three times and must not change between scans.
    """
    key_hash = xxhash64(*keys).alias("_digest")
    hashes = df.select(key_hash)
    if other_df is not None:
        hashes = hashes.union(other_df.select(key_hash))
    duplicate_hashes = hashes.groupBy("_digest").count().filter(col("count") > 1)
    candidates, unique = bloom_split(
        df.select("*", key_hash), duplicate_hashes, ["_digest"]
    )
    return candidates.drop("_digest"), unique.drop("_digest")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Apply :func:`first_per_key` to materialized data. If large, unique rows skip the shuffle."""
    if fits_broadcast(df):
        return first_per_key(df, keys, order_by)
    candidates, unique = split_duplicate_candidates(df, keys)
    return unique.unionByName(first_per_key(candidates, keys, order_by))


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Unlike a batch ``distinct``, a streaming one shuffles every duplicate. Running this first
    prevents a heavily duplicated row from overloading a single task.
    """

    def distinct_per_batch(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(distinct_per_batch, df.schema)
