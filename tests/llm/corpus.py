"""Helpers for building small test corpora. All texts, insults and addresses are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.definitions import build_sql_definition
from tallyhouse.llm.tokenizing import tokenizer_path

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tü".split()
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = """block bucket component content digest document group ids kept key length line name
    node offset original payload place row score size start target taken verdict words x""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences and paragraphs of synthetic words."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 5, 8, 3])[0]
        parts.append((word.title() if starts_sentence else word) + separator)
        starts_sentence = separator.startswith(".")
    return "".join(parts).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls in every column, empty and very long texts, ties, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (-5, None, "en", "web"),
    (-4, "", None, None),
    (-3, " \t\r\n\x0b\x0c", "en", "web"),
    (-2, "É\u00a0ü\u2003日本語 😀\x00 <|endoftext|> <s> it's  ▁", "xx", "é"),
    (-1, generate_text(-1, 30_000), "en", "web"),
    (1 << 62, "x" * 3000, "en", "web"),
    (None, generate_text(9001, 80), "en", "web"),
    (None, generate_text(9002, 80), None, "web"),
    (9003, generate_text(9003, 80), "en", None),
    (9003, generate_text(9003, 80), "en", None),
    (9004, generate_text(9003, 80), "en", "web"),
    (9004, generate_text(9005, 80), "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples.

    ``lang`` and ``source`` are optional. Adds ``n_chars`` and the conflicting columns.
    """
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    docs_df = spark.createDataFrame(table).coalesce(3)
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@cache
def library_encoder(name: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes whole texts to the tokenizer's library."""
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()
