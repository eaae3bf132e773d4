"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

Implemented entirely in Spark SQL. Text statistics are computed map-side, and only those statistics
are materialized and aggregated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from tallyhouse.llm.words import WORD_PATTERN, evaluate_once, text_or_empty, split_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize_and_cleanup, materialize

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Variance-stabilizing transforms of the statistics, each with the minimum scale allowed for any
# group. In good-quality text, repeated lines or phrases are far more common than excess symbols.
_MIN_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.045,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    # Smooth with a pseudo-count of 2: 1 duplicate in 3 lines is weaker evidence than 10 in 30.
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.14,
    "asin(sqrt(n_repeat_words / n_words))": 0.22,
}


def assess_quality(
    docs: DataFrame, false_positive_rate: float = 1e-4, min_group_size: int = 50
) -> DataFrame:
    """Compute statistics over each document's full text and flag whether to keep it.

    Returns ``doc_id``, the :data:`BASE_STATISTICS`, ``base_failed``, ``kept`` and ``distance``.

    * ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``#*$%&|<>``.
    * ``n_dup_lines`` counts the lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    * ``base_failed`` is true if there are fewer than 50 words or over half are in such trigrams.

    The remaining documents get a Mahalanobis ``distance`` from the minimum covariance determinant
    estimate for their ``lang`` and ``source``. They are kept unless it exceeds the threshold that
    gives ``false_positive_rate`` on normally distributed data. Feature vectors are deduplicated
    before fitting, so duplicates cannot bias the estimate. A group smaller than ``min_group_size``
    falls back to its language, then to the whole corpus. If the corpus is also too small, all
    remaining documents are kept.

    Null text has no words. A null language or source forms its own group. All rows are scored,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    scored = _score_quality(docs, struct("doc_id"), false_positive_rate, min_group_size)
    return scored.select(
        "row.doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, false_positive_rate: float = 1e-4, min_group_size: int = 50
) -> DataFrame:
    """Return all columns of the rows that pass :func:`assess_quality`, without shuffling text."""
    return (
        _score_quality(docs, struct("*"), false_positive_rate, min_group_size)
        .filter("kept")
        .select("row.*")
    )


def _score_quality(
    docs: DataFrame,
    passthrough: Column,
    false_positive_rate: float,
    min_group_size: int,
) -> DataFrame:
    n_features = len(_MIN_FEATURE_SCALES)
    features = array(
        *(F.expr(expr) / scale for expr, scale in _MIN_FEATURE_SCALES.items())
    )
    stats = materialize(
        _compute_text_statistics(docs, passthrough)
        .withColumn("base_failed", F.expr(_BASE_FAILED))
        .withColumn("x", when(~col("base_failed"), features))
    )
    group_keys = [
        to_json(F.slice(array("lang", "source"), 1, depth)) for depth in (2, 1, 0)
    ]

    def fit_estimates() -> DataFrame:
        distinct = (
            stats.filter(~col("base_failed")).select("lang", "source", "x").distinct()
        )
        points = materialize(distinct).select(
            explode(array(*group_keys)).alias("group"), "x"
        )
        return fit_robust_covariance(points, n_features, min_group_size)

    estimates = materialize_and_cleanup(docs.sparkSession, fit_estimates)
    distance = coalesce("distance", sqrt(F.abs(squared_distance(n_features))))
    scored = stats.withColumn("distance", lit(None).cast("double"))
    for key in group_keys:
        joined = lookup_join(
            scored.withColumn("group", key), estimates, ["group"], "word_chars"
        )
        scored = joined.withColumn("distance", distance).drop("center", "precision")

    threshold = chi_square_quantile(1 - false_positive_rate, n_features) ** 0.5
    return scored.withColumn(
        "kept", ~col("base_failed") & (zeroifnull("distance") <= threshold)
    )


def _compute_text_statistics(docs: DataFrame, passthrough: Column) -> DataFrame:
    text = text_or_empty("text")
    parsed = docs.select(
        passthrough.alias("row"),
        col("lang").cast("string"),
        col("source").cast("string"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip the most common characters first, so the counts below scan a much shorter string.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rest"),
    )

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace("rest", pattern, ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return parsed.select("row", "lang", "source", *count_cols)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram."""
    starts = evaluate_once(words, _find_repeated_trigrams)
    covered_positions = transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(covered_positions)))


def _find_repeated_trigrams(words: Column) -> Column:
    """Return the start positions of word trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is first packed into a long: 32 bits of
    hash and 32 bits of position. Only trigrams with matching hashes are compared as strings. The
    last two windows have fewer than three words, so they never match another.
    """

    def pack_trigram(word: Column, pos: Column) -> Column:
        digest = xxhash64(word, get(words, pos + 1), get(words, pos + 2))
        return shiftleft(digest, 32).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", *(get(words, pos + offset) for offset in range(3)))
        return struct(text.alias("text"), pos.alias("place"))

    candidates = _find_duplicates_by_key(
        transform(words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    return _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )["place"]


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``, by sorting and comparing adjacent items.

    ``key`` must be the leading part of an item's sort order.
    """

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(sort_array(items), filter_duplicates)
