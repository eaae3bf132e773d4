"""Predefined corpus jobs. Each takes a Spark session and a directory of input Parquet tables."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.embedding_duplicates import cluster_embeddings
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.mixing import Mixture, measure_corpus, mix_sources
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import tokenizer_path
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyhouse.llm.warc import read_captures, write_warc
from tallyhouse.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    return pack_for_training(_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences.

    The model is trained without the held-out labels.
    """
    scored = score_toxicity(
        _table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "sentences")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    folder = scratch_folder(spark, "tokens")
    docs = _table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return mix_for_training(_table(spark, data_dir, "documents")).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read their records back through the index."""
    folder = scratch_folder(spark, "warc")
    pages = _table(spark, data_dir, "pages")
    write_warc(pages, folder)
    records = read_captures(pages, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = _table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity of four-word shingles."""
    return cluster_near_duplicates(
        _table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    return assess_quality(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at cosine similarity 0.93."""
    return cluster_embeddings(_table(spark, data_dir, "embeddings"), threshold=0.93)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    labels = _table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_table(spark, data_dir, "documents"), labels)


def mix_for_training(docs: DataFrame) -> Mixture:
    """Build a mixture the size of ``docs``, cycling :data:`SOURCE_WEIGHTS` over its sources."""
    corpus = measure_corpus(docs)
    return mix_sources(corpus, dict(zip(corpus.source_sizes, cycle(SOURCE_WEIGHTS))))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the segments with a checksum of their token ids."""
    segments = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
