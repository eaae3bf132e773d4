"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages
except the last preserve the input columns. Null and empty texts pass the toxicity stage and are
dropped by the quality stage. See each operator for how it handles other nulls, duplicate rows
and extra columns. Every stage accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    mix_for_training,
    pack_for_training,
    train_toxicity_model,
)
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import materialize_and_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the target source mix. Copies keep their id."""
    return mix_for_training(docs).apply_to(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks with positions in the packed sequences."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
