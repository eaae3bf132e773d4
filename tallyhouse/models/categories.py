"""Merchant category prediction using naive Bayes on name tokens and typical payment amount.

The model is a table of counts, so subtracting a merchant's own contribution gives the exact
leave-one-out model. Every labelled merchant is therefore a valid test case without retraining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    lower,
    min_by,
    split,
    struct,
    when,
)

from tallyhouse.functions.predicates import has_category, has_status
from tallyhouse.operators.joins import lookup_join
from tallyhouse.rules import SUCCESS
from tallyhouse.sources.scratch import materialize

# Pseudo-count that smooths each feature towards the overall category distribution.
_PRIOR_MERCHANTS = 1.5
# Shared by all merchants, so the largest categories are candidates when no other feature helps.
_BASELINE_FEATURE = ""


def predict_categories(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each merchant's actual category and its leave-one-out prediction."""
    featurized = materialize(_with_category_features(merchants, payments))
    features = featurized.withColumn("clue", explode("clues")).drop("clues")
    labelled = features.filter("is_labelled").withColumnRenamed(
        "merchant_category", "candidate"
    )
    is_baseline = col("clue") == _BASELINE_FEATURE

    counts = materialize(
        labelled.groupBy("clue", "candidate").agg(count("*").alias("with_clue"))
    )
    class_sizes = counts.filter(is_baseline).select(
        "candidate", col("with_clue").alias("size")
    )
    # On priors alone, only the largest category can win, or the second largest after leave-one-out.
    fallbacks = (
        counts.filter(is_baseline).orderBy(desc("with_clue"), "candidate").limit(2)
    )
    candidates = counts.filter(~is_baseline).unionByName(fallbacks)
    model = materialize(lookup_join(candidates, class_sizes, ["candidate"], "clue"))

    own_count = (col("candidate") == col("merchant_category")).cast("int")
    num_others = class_sizes.agg(F.sum("size")).scalar() - col("is_labelled").cast(
        "int"
    )
    support = col("with_clue") - own_count
    prior = col("prior")
    evidence = when(is_baseline, 0.0).otherwise(
        log1p(support / (_PRIOR_MERCHANTS * prior))
    )
    predictions = (
        lookup_join(features, model, ["clue"], "merchant_id", "inner")
        .filter(support > 0)
        .withColumn("prior", (col("size") - own_count) / num_others)
        .groupBy("merchant_id", "candidate")
        .agg(F.round(log(F.max(prior)) + F.sum(evidence), 9).alias("score"))
        .groupBy("merchant_id")
        .agg(min_by("candidate", struct(-col("score"), "candidate")).alias("predicted"))
    )
    return featurized.join(predictions, "merchant_id", "left").select(
        "merchant_id",
        "merchant_category",
        "is_labelled",
        col("predicted").alias("predicted_category"),
    )


def _with_category_features(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    amount_band = floor(2 * avg(log("amount"))).cast("string")
    ticket_sizes = payments.filter(has_status(SUCCESS)).groupBy("merchant_id")
    ticket_sizes = ticket_sizes.agg(
        concat(lit("typical amount "), amount_band).alias("ticket")
    )
    tokens = split(lower("merchant_name"), r"[^\p{L}\p{M}\p{N}]+")
    features = array_compact(
        array_union(tokens, array("ticket", lit(_BASELINE_FEATURE)))
    )
    return merchants.join(ticket_sizes, "merchant_id", "left").select(
        "merchant_id",
        "merchant_category",
        has_category().alias("is_labelled"),
        features.alias("clues"),
    )
