"""Skew-aware enrichment of rows with group-level statistics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import hot_key_filter, rows_per_task
from tallyhouse.sources.scratch import materialize

_DIGEST = "_key_digest"


def group_window(key: str, *columns: str) -> WindowSpec:
    """Return a window over ``key`` and ``columns``, for ``whole`` in :func:`with_group_stats`."""
    # IDs often share a prefix, so sorting by a hash first avoids most string comparisons.
    return Window.partitionBy(_DIGEST, key, *columns)


def with_group_stats(
    df: DataFrame,
    key: str,
    groupings: Mapping[tuple[str, ...], Mapping[str, Column]],
    spread_by: str,
    whole: Callable[[DataFrame], DataFrame] = lambda df: df,
    in_parts: Callable[[DataFrame], Mapping[tuple[str, ...], DataFrame]] = lambda _: {},
    source: DataFrame | None = None,
) -> DataFrame:
    """Add named aggregates to each row, grouped by ``key`` plus each grouping's extra columns.

    Non-hot keys need one shuffle for all groupings. Hot-key rows are not repartitioned by key:
    they use partial aggregation, and the results are joined back. ``df`` should be materialized,
    or derived row for row from the materialized table ``source``.

    Statistics that are not simple aggregates need both callbacks: ``whole`` adds them to non-hot
    rows using :func:`group_window`, and ``in_parts`` computes them from hot rows as a mapping of
    join keys to lookup tables.
    """
    spark = df.sparkSession
    materialized = df if source is None else source
    is_hot = hot_key_filter(materialized, [key])
    if is_hot is not None and df is not materialized:
        df = materialize(df)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        materialized.count() // rows_per_task(spark),
    )

    non_hot = df if is_hot is None else df.filter(~is_hot)
    non_hot = whole(
        non_hot.repartition(num_partitions, key).withColumn(_DIGEST, xxhash64(key))
    )
    for columns, aggregates in groupings.items():
        window = group_window(key, *columns)
        non_hot = non_hot.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    if is_hot is None:
        return non_hot.drop(_DIGEST)

    joined = hot = materialize(df.filter(is_hot))
    lookups = list(in_parts(hot).items())
    for columns, aggregates in groupings.items():
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        lookups.append(((key, *columns), hot.groupBy(key, *columns).agg(*agg_exprs)))
    for join_keys, stats in lookups:
        joined = lookup_join(joined, materialize(stats), join_keys, spread_by)
    return non_hot.drop(_DIGEST).unionByName(joined)
