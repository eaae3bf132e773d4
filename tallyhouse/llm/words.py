"""Text and word-splitting helpers. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(value.cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every word."""
    return transform(array(value), func)[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word in a buffer of concatenated UTF-8 texts."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
