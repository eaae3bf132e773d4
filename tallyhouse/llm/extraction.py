"""Main text extraction using gradient-boosted trees over DOM nodes and hierarchical decoding.

The model scores whether a node contains main text from its subtree's text and link density, the
keywords in its own and its ancestors' attributes, its depth and its siblings. Decoding then finds
the best selection for the whole page in which no node is kept under a dropped ancestor.
"""

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from tallyhouse.llm.batches import Batches, chunk_batches, map_batches
from tallyhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.llm.dom import Forest
from tallyhouse.llm.dom_features import NodeTable
from tallyhouse.llm.layouts import ARTICLE_MARK, compose_page
from tallyhouse.llm.words import text_or_empty

_BLOCK_SEPARATOR = "\n\n"
_HTML_CHUNK_BYTES = 1 << 19


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Extract each page's main text with ``model``, which defaults to :func:`general_extractor`.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (in code points). The text consists of
    the selected blocks in document order, separated by a blank line. Character references are
    decoded, and whitespace within a block is collapsed. A single ``<br>`` becomes a space, while
    two in a row end the block.

    The text is empty if ``html`` is null, empty or has no main text. Malformed markup is parsed
    leniently at any length or depth. Every row is processed, including duplicates and rows with a
    null ``page_id`` or ``url``. Other columns are ignored; empty input returns no rows.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(
        model or general_extractor()
    )
    sanitized_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), _sanitize_utf8("html")
    )
    extract = functools.partial(_extract_text_batches, broadcast_model)
    return map_batches(
        sanitized_df, extract, "page_id long, url string, text string, n_chars long"
    )


def train_extractor(labelled_df: DataFrame, max_nodes: int = 200_000) -> BoostedTrees:
    """Train a model on pages with their ``html`` and the expected ``text``.

    Parsing and feature extraction run in Spark. The trees are fitted on a hash-based sample of at
    most ``max_nodes`` nodes.
    """
    sanitized_df = labelled_df.select(_sanitize_utf8("html"), _sanitize_utf8("text"))
    nodes_df = map_batches(
        sanitized_df, _featurize_nodes, "features array<float>, is_main boolean"
    )
    sample = nodes_df.orderBy(xxhash64("features")).limit(max_nodes).toArrow()
    if len(sample) == 0:
        raise ValueError("None of the labelled pages has any text.")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_boosted_trees(features.T.copy(), sample["is_main"].to_numpy())


@functools.cache
def general_extractor(n_pages: int = 2000) -> BoostedTrees:
    """Return a site-agnostic model, trained once per process on ``n_pages`` synthetic pages."""
    pages = map(compose_page, range(n_pages))
    return fit_boosted_trees(
        *_build_training_examples(pages, lambda page_idx, block: ARTICLE_MARK in block)
    )


def extract_page_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page, scoring all pages in a single batch."""
    forest, table = _parse_pages(pages)
    is_selected = table.decode(model.log_odds(table.features()))
    blocks_by_page = [[] for _ in range(table.page[-1] + 1)]
    for node, text in forest.texts.items():
        if is_selected[node]:
            blocks_by_page[table.page[node]].append(text)
    return [_BLOCK_SEPARATOR.join(blocks) for blocks in blocks_by_page]


def _sanitize_utf8(column: str):
    return make_valid_utf8(text_or_empty(column)).alias(column)


def _parse_pages(pages: Iterable[str]) -> tuple[Forest, NodeTable]:
    forest = Forest()
    for html in pages:
        forest.add_page(html)
    return forest, NodeTable(forest)


def _build_training_examples(
    pages: Iterable[str], is_main: Callable[[int, str], bool]
) -> tuple[np.ndarray, ...]:
    """Return features and labels for the non-root nodes that contain text.

    A node's label is true if ``is_main`` holds for any text block in its subtree.
    """
    forest, table = _parse_pages(pages)
    has_text, has_main = np.zeros((2, len(forest.nodes)), bool)
    for node, text in forest.texts.items():
        has_text[node], has_main[node] = True, is_main(table.page[node], text)
    train_mask = (table.below(has_text) > 0) & ~table.is_root
    return (
        table.features().compress(train_mask, axis=1),
        table.below(has_main)[train_mask] > 0,
    )


def _featurize_nodes(batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "html", limit=_HTML_CHUNK_BYTES):
        expected_blocks = [
            set(text.split(_BLOCK_SEPARATOR)) for text in batch["text"].to_pylist()
        ]
        features, labels = _build_training_examples(
            batch["html"].to_pylist(),
            lambda page_idx, block: block in expected_blocks[page_idx],
        )
        feature_vectors = pa.FixedSizeListArray.from_arrays(
            features.T.ravel(), len(features)
        )
        yield pa.record_batch(
            {
                "features": feature_vectors.cast(pa.list_(pa.float32())),
                "is_main": labels,
            }
        )


def _extract_text_batches(model: Broadcast, batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "html", limit=_HTML_CHUNK_BYTES):
        texts = extract_page_texts(batch["html"].to_pylist(), model.value)
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("n_chars", pa.array(map(len, texts), pa.int64()))
        )
