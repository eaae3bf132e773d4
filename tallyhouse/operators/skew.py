"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

HOT_KEY_ROWS = "spark.tallyhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
_MIN_BUCKETS = 1 << 14
_HOT_FACTOR = 4


def rows_per_task(spark: SparkSession) -> int:
    """Return the row limit for an unsplit group in one task (``spark.tallyhouse.hotKeyRows``)."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

    Keys are hashed into several buckets per shuffle partition. A bucket is hot if its row count
    exceeds both several times the mean and the session's ``spark.tallyhouse.hotKeyRows``. All rows
    of a key stay on the same side, so the split does not affect results. ``df`` is scanned several
    times, so it should be materialized.
    """
    is_hot = hot_key_filter(df, keys)
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the hot-key predicate for :func:`split_hot_keys`, or ``None`` if no key is hot."""
    conf = df.sparkSession.conf
    n_buckets = max(
        _MIN_BUCKETS, _HOT_FACTOR * int(conf.get("spark.sql.shuffle.partitions"))
    )
    row_limit = rows_per_task(df.sparkSession)

    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    large_buckets = dict(
        df.groupBy(bucket).count().filter(col("count") > row_limit).collect()
    )
    mean_size = df.count() / n_buckets if large_buckets else 0
    hot_buckets = [
        index for index, size in large_buckets.items() if size > _HOT_FACTOR * mean_size
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None
