"""Join strategies for large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

_SKEW_SPLITTING = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
_SKEW_JOIN_CONFS = 8
_MAX_SALTED_KEYS = 1 << 16
# Bloom filter size in 64-bit words, giving a 3% false positive rate at 6 million keys. The filter
# is broadcast as one row per word and takes at most 40 MB.
_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join on ``keys`` with null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one or a few rows per key.

    A small lookup is broadcast. A larger one is shuffled once, and adaptive query execution (AQE)
    splits skewed partitions, replicating only their lookup rows. AQE only splits a shuffle that no
    other operator depends on, which an extra join key guarantees. When skew join handling is off,
    as in stateful streams, that key is a salt derived from the fact column ``spread_by``, which
    must vary within a key.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how, where)
    if all(
        facts.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SPLITTING
    ):
        # Always 0, but not a literal, which the optimizer would remove from the join.
        fact_salt = lookup_salt = pmod(F.hash(*keys), lit(1))
    else:
        fact_salt = pmod(F.hash(spread_by), lit(_SKEW_JOIN_CONFS))
        lookup_salt = explode(sequence(lit(0), lit(_SKEW_JOIN_CONFS - 1)))
    salted = facts.withColumn("_salt", fact_salt)
    replicas = lookup.withColumn("_salt", lookup_salt)
    return null_safe_join(salted, replicas, [*keys, "_salt"], how, where).drop("_salt")


def fan_out_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str, facts_per_salt: int
) -> DataFrame:
    """Inner join to a lookup that adds substantial data or work per fact row.

    AQE sees only the small input of such a join, so hot keys are salted explicitly, with one salt
    per roughly ``facts_per_salt`` rows. Other keys are not replicated. The target rows per salt is
    at least 1/65,536 of all facts, which bounds the broadcast table of hot keys. ``facts`` is
    scanned several times, so it should be materialized.
    """
    rows_per_salt = greatest(count("*") / _MAX_SALTED_KEYS, lit(facts_per_salt))
    hot_keys = broadcast(
        facts.groupBy(key)
        .count()
        .select(
            key,
            ceil(col("count") / facts.select(rows_per_salt).scalar()).alias("_salts"),
        )
        .filter(col("_salts") > 1)
    )
    n_salts = coalesce("_salts", lit(1))
    salted, replicas = (
        df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
        for df, salt in (
            (facts, pmod(xxhash64(spread_by), n_salts)),
            (lookup, explode(sequence(lit(0), n_salts - 1))),
        )
    )
    return (
        repartition_by_keys(salted, [key, "_salt"])
        .join(replicas, [key, "_salt"])
        .drop("_salt")
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit shuffle partition count so AQE cannot coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large ``df`` whose ``keys`` occur in the much smaller ``keys_df``.

    If there are too many keys to broadcast, a Bloom filter drops most non-matching rows before
    the shuffle, and the exact join removes the false positives.
    """
    keys_df = keys_df.select(*keys).distinct()
    if fits_broadcast(keys_df):
        return null_safe_join(df, broadcast(keys_df), keys, "left_semi")
    return null_safe_join(bloom_filtered(df, keys_df, keys), keys_df, keys, "left_semi")


def bloom_filtered(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows matching ``keys_df`` on ``keys``, plus false positives, without shuffling them."""
    return bloom_split(df, keys_df, keys)[0]


def bloom_split(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`bloom_filtered`) and definite non-matches."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return (
        df.join(broadcast(bloom), may_match, "left_semi"),
        df.join(broadcast(bloom), may_match, "left_anti"),
    )
