"""Exact similarity joins that avoid all-pairs comparison."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import fan_out_join, lookup_join, repartition_by_keys
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.sources.scratch import materialize

# Keeps floating-point error from dropping a pair that lies exactly on a bound.
_EPSILON = 1e-12
# A member with more owners than this is common, and its owners are joined in blocks of this size.
_BLOCK = 256
_PAIRS_PER_SALT = 16
_PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]


def jaccard_self_join(
    memberships: DataFrame, owner: str, member: str, threshold: float, min_size: int
) -> DataFrame:
    """Return owner pairs ``first < second`` with Jaccard ``similarity`` of at least ``threshold``.

    Only owners with at least ``min_size`` members are compared. Uses prefix filtering (Xiao et
    al., 2008): with every set sorted by ascending member frequency, similar sets must have
    overlapping prefixes. The most frequent members sort last. They generate candidates only for
    sets that could reach the threshold on those members alone, but count in full when candidates
    are verified.
    """
    entries = order_members_by_frequency(
        memberships.select(owner, member).toDF("owner", "member"), min_size
    )
    candidates = materialize(generate_candidate_pairs(entries, threshold, min_size))
    small_members, large_members = (
        entries.select(col("owner").alias(side), "member")
        for side in ("small", "large")
    )
    overlaps = (
        fan_out_join(candidates, small_members, "small", "large", _PAIRS_PER_SALT)
        .join(large_members, ["large", "member"], "left_semi")
        .groupBy(_PAIR_COLUMNS)
        .count()
    )
    small_size = col("small_size")
    large_size = col("large_size")
    return overlaps.select(
        least("small", "large").alias("first"),
        greatest("small", "large").alias("second"),
        (col("count") / (small_size + large_size - col("count"))).alias("similarity"),
    ).filter(col("similarity") >= threshold)


def order_members_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Rank each owner's members by ascending frequency, keeping those with multiple owners.

    ``owners`` is the member's frequency, ``size`` the size of the owner's set, ``n_common`` the
    number of common members in that set, and ``rest`` the number ranked after this member.
    """
    memberships = materialize(memberships.distinct())
    frequency = materialize(
        memberships.groupBy("member").agg(count("*").alias("owners"))
    )
    counters = {"members": lit(1), "common": (col("owners") > _BLOCK).cast("int")}
    with_counts = lookup_join(memberships, frequency, ["member"], "owner").withColumns(
        counters
    )
    ranked = with_running_totals(
        with_counts, ["owner"], ["owners", "member"], list(counters)
    )
    size = col("total_members")
    rank = col("running_members")
    return materialize(
        ranked.filter((size >= min_size) & (col("owners") > 1)).select(
            "owner",
            "member",
            "owners",
            size.alias("size"),
            col("total_common").alias("n_common"),
            (size - rank).alias("rest"),
        )
    )


def generate_candidate_pairs(
    entries: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return candidate ``(small, large)`` owner pairs, a superset of the similar pairs.

    Requiring two prefix matches, where safe, prunes nearly all false positives. The prefix is not
    extended over common members, as that would pair up all their owners. If the second match is
    on a common member, so are all later ones, so it suffices to check that both sets have enough
    common members to reach the minimum overlap.
    """
    min_matches = min(2, math.ceil(threshold * min_size - _EPSILON))
    min_overlap = _min_overlap(threshold, col("small_size"), col("large_size"))
    has_enough_common = F.max(least("small_common", "large_common")) + 1 >= min_overlap
    return (
        find_prefix_matches(entries, threshold, min_matches)
        .groupBy(_PAIR_COLUMNS)
        .agg(((count("*") >= min_matches) | has_enough_common).alias("is_proposed"))
        .filter("is_proposed")
        .select(_PAIR_COLUMNS)
    )


def find_prefix_matches(
    entries: DataFrame, threshold: float, min_matches: int
) -> DataFrame:
    """Return each prefix ``member`` shared by two owners that can still reach ``threshold``.

    Each member's owners are hashed into blocks, and each pair of blocks is joined independently.
    """
    size = col("size")
    n_blocks = ceil(col("owners") / _BLOCK)
    max_overlap = col("rest") + when(n_blocks > 1, 1).otherwise(min_matches)

    def build_join_side(
        side: str, other_side: str, min_other_size: Column
    ) -> DataFrame:
        prefixes = entries.filter(
            max_overlap >= _min_overlap(threshold, size, min_other_size)
        )
        blocks = prefixes.select(
            "member",
            col("owner").alias(side),
            size.alias(f"{side}_size"),
            max_overlap.alias(f"{side}_reach"),
            col("n_common").alias(f"{side}_common"),
            pmod(xxhash64("owner"), n_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), n_blocks - 1)).alias(f"{other_side}_block"),
        )
        return repartition_by_keys(blocks, join_keys)

    join_keys = ["member", "small_block", "large_block"]
    min_overlap = _min_overlap(threshold, col("small_size"), col("large_size"))
    return (
        build_join_side("small", "large", size)
        .join(build_join_side("large", "small", threshold * size), join_keys)
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(least("small_reach", "large_reach") >= min_overlap)
    )


def _min_overlap(threshold: float, size: Column, other_size: Column) -> Column:
    return threshold / (1 + threshold) * (size + other_size) * (1 - _EPSILON)


def one_edit_links(df: DataFrame, node: str, block: str, text: str) -> DataFrame:
    """Return ``(node, neighbor)`` edges connecting strings at edit distance 1 within a block.

    Strings must be distinct within a block. Each is indexed by itself and its single-character
    deletion variants. Two strings differ by an insertion if one is a variant of the other, and by
    a substitution if they share a variant at the same position. Each such group is bounded by the
    alphabet size and linked to one representative, which gives the same connected components as
    linking all pairs.
    """
    position = col("place")
    prefix = substr(col(text), lit(1), position - 1)
    deletion_variant = concat(prefix, substr(col(text), position + 1))
    # Position 0 deletes nothing. A 128-bit hash keeps long strings from inflating the shuffle.
    variants = (
        df.withColumn("place", explode(sequence(lit(0), char_length(text))))
        .withColumn("variant", deletion_variant)
        .select(
            col(node).alias("node"),
            "place",
            xxhash64(block, "variant").alias("digest_high"),
            xxhash64("variant", block).alias("digest_low"),
        )
    )
    variant_window = Window.partitionBy("digest_high", "digest_low")
    position_window = Window.partitionBy("digest_high", "digest_low", "place")
    unedited_node = F.min(when(position == 0, col("node"))).over(variant_window)
    neighbor = coalesce(unedited_node, F.min("node").over(position_window))
    return variants.select("node", neighbor.alias("neighbor")).filter(
        "node <> neighbor"
    )
