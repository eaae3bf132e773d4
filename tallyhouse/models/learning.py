"""Shared model utilities: a time-based holdout and a calibrated classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from tallyhouse.sources.scratch import materialize


def holdout_start_date(df: DataFrame, days: int) -> Column:
    """Return the start of a holdout of length ``days`` ending on the max ``transaction_date``."""
    max_date = df.agg(F.max("transaction_date")).first()[0]
    return date_sub(lit(max_date).cast("date"), days - 1)


def with_predicted_probability(
    unseen: DataFrame,
    training: DataFrame,
    features: Sequence[str],
    label: str,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on ``training`` and add the probability of ``label`` to ``unseen``.

    String features are categorical, and values absent from training have no effect. Identical
    training rows become one weighted row, so low-cardinality features keep the fit cheap at scale.
    """
    samples = materialize(
        training.groupBy(*features, col(label).cast("int").alias(label)).count()
    )
    label_counts = dict(samples.groupBy(label).sum("count").collect())
    if len(label_counts) < 2:
        smoothed_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
        return unseen.withColumn(name, lit(smoothed_rate))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 13
    )
    # Regularization decays with sample size. It prevents overconfidence on small separable data.
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=1 / sum(label_counts.values())
    )
    scored = estimator.fit(hasher.transform(samples)).transform(
        hasher.transform(unseen)
    )
    return scored.select(*unseen.columns, vector_to_array("probability")[1].alias(name))
