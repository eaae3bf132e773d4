"""Exact window calculations over groups of any size.

A window function processes each group in a single task. Here, oversized groups are
range-partitioned into *slices*, the window runs within each slice, and the results are combined
with a summary of the other slices. Only the first and last key of a slice can span slices, so
the summary has at most two rows per shuffle partition and can be broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE, _POSITION = "_slice", "_position"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from preceding rows of the same key."""

    def last_before(
        column: Column | str, partition_by: Sequence[str], order_by: Order
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        return last(column, ignorenulls=True).over(window)

    def apply_to_groups(groups: DataFrame) -> DataFrame:
        return groups.withColumn(output_col, last_before(value, keys, order))

    def apply_to_slices(slices: DataFrame) -> DataFrame:
        last_value = max_by(value, when(value.isNotNull(), col(_POSITION)))
        boundary_values = (
            slices.groupBy(_SLICE, *keys)
            .agg(last_value.alias("_last"))
            .select(
                _SLICE,
                *keys,
                last_before("_last", keys, [_SLICE]).alias("_handed_over"),
            )
            .filter(col("_handed_over").isNotNull())
        )
        within_slice = last_before(value, [_SLICE, *keys], [_POSITION])
        return (
            _join_summary(
                slices.withColumn(output_col, within_slice), boundary_values, keys
            )
            .withColumn(output_col, coalesce(output_col, "_handed_over"))
            .select(*df.columns, output_col)
        )

    return _apply_by_group_size(df, keys, order, apply_to_groups, apply_to_slices)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum ``running_<column>`` and the group total ``total_<column>`` per key.

    ``columns`` must not contain nulls. If ``keys`` is empty, the whole table is one group.
    """

    def build_sums(partition_by: Sequence[str], order_by: Order) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return {
            f"{kind}_{column}": F.sum(column).over(window.rowsBetween(*frame))
            for column in columns
            for kind, frame in (
                ("running", _CUMULATIVE_FRAME),
                ("total", _UNBOUNDED_FRAME),
            )
        }

    def apply_to_groups(groups: DataFrame) -> DataFrame:
        return groups.withColumns(build_sums(keys, order))

    def apply_to_slices(slices: DataFrame) -> DataFrame:
        slice_sums = build_sums(keys, [_SLICE])
        offset_cols = [
            (slice_sums[f"{kind}_{column}"] - col(column)).alias(
                f"_other_{kind}_{column}"
            )
            for column in columns
            for kind in ("running", "total")
        ]
        spans_slices = count("*").over(Window.partitionBy(*keys)) > 1
        offsets = (
            slices.groupBy(_SLICE, *keys)
            .agg(*(F.sum(column).alias(column) for column in columns))
            .select(_SLICE, *keys, *offset_cols, spans_slices.alias("_is_shared"))
            .filter("_is_shared")
        )
        within_slice = slices.withColumns(build_sums([_SLICE, *keys], [_POSITION]))
        return _join_summary(within_slice, offsets, keys).select(
            *df.columns,
            *(
                (col(name) + zeroifnull(f"_other_{name}")).alias(name)
                for name in slice_sums
            ),
        )

    return _apply_by_group_size(df, keys, order, apply_to_groups, apply_to_slices)


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    group_fn: Callable[[DataFrame], DataFrame],
    slice_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``group_fn`` to groups that fit in one task and ``slice_fn`` to slices of the rest."""
    if not keys:
        return slice_fn(_range_partition(df, order))
    regular_df, hot_df = split_hot_keys(materialize(df), keys)
    if hot_df is None:
        return group_fn(regular_df)
    return group_fn(regular_df).unionByName(
        slice_fn(_range_partition(hot_df, [*keys, *order]))
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )


def _join_summary(
    slices: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(slices, broadcast(summary), [_SLICE, *keys], "left")
