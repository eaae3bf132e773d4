"""Bronze payment rows excluded from silver, with their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.dedup import asc_nulls_last
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_previous
from tallyhouse.plans.silver import (
    TRANSACTION_DEDUP_ORDER,
    has_valid_amount,
    standardize_transactions,
)
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.sources.scratch import materialize

_COMPARED_FIELDS = sorted(set(schemas.PAYMENT.names) - {"transaction_id"})


def _find_duplicate_rows(bronze: DataFrame, rules: CleansingRules) -> DataFrame:
    """Return valid rows that share a transaction id, matching on id alone before any cleaning."""
    valid = bronze.filter(has_valid_amount(rules))
    duplicate_ids = (
        valid.groupBy("transaction_id").count().filter(col("count") > 1).drop("count")
    )
    return lookup_join(
        valid,
        materialize(duplicate_ids),
        ["transaction_id"],
        "ingested_at",
        "left_semi",
    )


def rejected_rows(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return every row dropped by cleansing, with its raw values and a ``reason`` column."""
    amount = col("amount")
    reject_reason = (
        when(amount.isNull() | isnan(amount), "missing_amount")
        .when(amount <= 0, "non_positive_amount")
        .when(amount > rules.max_amount, "above_limit")
    )
    invalid = bronze.withColumn("reason", reject_reason).dropna(subset="reason")

    duplicates = _find_duplicate_rows(bronze, rules).withColumn(
        "raw", struct(*bronze.columns)
    )
    # A unique id breaks ties between identical rows, so a skewed key can be split across tasks.
    standardized = standardize_transactions(duplicates, rules).withColumn(
        "copy", monotonically_increasing_id()
    )
    order = asc_nulls_last([*TRANSACTION_DEDUP_ORDER, "copy"])
    ranked = with_previous(
        standardized, ["transaction_id"], order, col("copy"), "better_copy"
    )
    dropped = ranked.dropna(subset="better_copy")
    return invalid.unionByName(
        dropped.select("raw.*", lit("duplicate").alias("reason"))
    )


def find_duplicate_conflicts(
    bronze: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each duplicated transaction id with the fields that conflict after cleaning."""

    def has_conflict(field: str) -> Column:
        is_partly_null = (count(field) > 0) & (count(field) < count("*"))
        return is_partly_null | (F.min(field) != F.max(field))

    duplicates = _find_duplicate_rows(bronze.dropna(subset="transaction_id"), rules)
    standardized = standardize_transactions(duplicates, rules)
    versions = standardized.groupBy("transaction_id", *_COMPARED_FIELDS).count()
    conflict_flags = {field: has_conflict(field) for field in _COMPARED_FIELDS}
    return versions.groupBy("transaction_id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        concat_matching_names(conflict_flags).alias("conflicting_fields"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
