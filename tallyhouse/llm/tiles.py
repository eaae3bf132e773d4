"""Pairwise comparison within hash buckets, using bounded-size tiles instead of one row per pair.

Within a bucket, every *left* member is compared with every *right* member. Both sides are split
into blocks, and a tile pairs one left block with one right block. This spreads a bucket of any
size across tasks, and each pair appears in exactly one of the bucket's tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Batches, slice_by_size, concat_ranges

_PAIR_CHUNK_SIZE = 1 << 15


def replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to its tiles and partition the result by ``tile``.

    ``members`` has ``bucket``, ``node``, ``is_left``, ``is_right``, and the per-bucket counts
    ``n_left`` and ``n_right``. A block has about ``block_size`` members. The output columns
    ``on_left`` and ``on_right`` indicate which sides of its tile a row belongs to.
    """
    n_rows, n_cols = (ceil(col(name) / block_size) for name in ("n_left", "n_right"))
    row = pmod(xxhash64("node", lit("row")), n_rows)
    column = pmod(xxhash64("node", lit("column")), n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    column_tiles = sequence(column, column + (n_rows - 1) * n_cols, n_cols)
    tile_indices = array_union(
        when(col("is_left"), row_tiles).otherwise(array()),
        when(col("is_right"), column_tiles).otherwise(array()),
    )
    tile_index = col("place")
    tile_exprs = {
        "tile": xxhash64("bucket", tile_index),
        "on_left": col("is_left") & (tile_index - tile_index % n_cols == row * n_cols),
        "on_right": col("is_right") & (tile_index % n_cols == column),
    }
    replicated = members.withColumn("place", explode(tile_indices)).withColumns(
        tile_exprs
    )
    return partition_by_tile(replicated.drop("bucket", "place", "n_left", "n_right"))


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort so that the rows of each ``tile`` are contiguous in one partition."""
    return df.repartition("tile").sortWithinPartitions("tile")


def align_batches_to_tiles(batches: Batches) -> Batches:
    """Realign batch boundaries so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all left-right pairs within each tile, in bounded-size chunks.

    Left indices are ascending, and all pairs for a left row are in the same chunk. Self-pairs
    are excluded.
    """
    tiles = batch["tile"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(batch[side]) for side in ("on_left", "on_right")
    )
    starts, ends = (
        np.searchsorted(tiles[right_rows], tiles[left_rows], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for chunk in slice_by_size(counts, _PAIR_CHUNK_SIZE):
        left = np.repeat(left_rows[chunk], counts[chunk])
        right = right_rows[concat_ranges(starts[chunk], counts[chunk])]
        yield left[left != right], right[left != right]
