"""Tests for quality statistics and outlier detection. The low-quality documents are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.covariance import chi_square_quantile, fit_robust_covariance
from tallyhouse.llm.quality import assess_quality
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_and_base_rules_with_too_few_rows_to_fit(spark):
    rng = random.Random(0)
    distinct_words = [f"w{n}" for n in range(99)]
    fragments = ["a ", "b ", "a\n", "\n", " ", "#", "😀", "\r", "\u00a0", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [" ".join(distinct_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(distinct_words[:count] + distinct_words[:25]) for count in (74, 75)
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts)) + [(999, "spam " * 50_000)]

    expected = [
        (doc_id, *compute_expected_statistics(text)) for doc_id, text, *_ in rows
    ]
    actual = assess_quality(documents(spark, rows))
    assert to_multiset(actual) == to_multiset(
        (*row, not row[-1], None) for row in expected
    )


def test_outliers_are_detected_per_language_and_source(spark):
    def make_symbol_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", " | ")

    inliers = [(n, generate_text(n, 60 + n), "en", "web") for n in range(200)]
    inliers += [(n, make_symbol_text(n), "en", "tables") for n in range(200, 260)]
    inliers += [
        (260, generate_text(260, 99), "en", "rare"),
        (261, generate_text(261, 99), None, None),
    ]
    outliers = [(n, make_symbol_text(n), "en", "web") for n in range(300, 330)]
    outliers += [
        (n, generate_text(7, 99).upper(), "en", "web") for n in range(400, 900)
    ]
    outliers += [
        (900, generate_text(900, 120), "en", "tables"),
        (901, make_symbol_text(901), "en", "rare"),
    ]
    outliers += [(902, generate_text(902, 99).upper(), None, None)]

    actual = assess_quality(documents(spark, inliers + outliers)).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} == {row[0] for row in inliers}


def test_documents_with_many_short_duplicate_lines_are_outliers(spark):
    def make_text_with_duplicate_lines(n_duplicates: int, n_lines: int) -> str:
        parts = np.array_split(
            split_words(generate_text(n_lines, 600)), n_lines - n_duplicates - 1
        )
        lines = [" ".join(part) for part in parts]
        for n in range(n_duplicates + 1):
            lines[n % len(lines)] += "\nmulo"
        return "\n".join(lines)

    inliers = [(1, 3), (2, 5), (12, 40), (16, 40)]
    outliers = [(20, 40), (24, 40), (28, 40), (6, 10)]
    texts = [
        make_text_with_duplicate_lines(*line_counts)
        for line_counts in outliers + inliers
    ] + [generate_text(n, 300) for n in range(200)]

    actual = assess_quality(documents(spark, enumerate(texts))).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == set(range(len(outliers)))


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 500], [500, 400]])
    inliers = rng.multivariate_normal([10, -20], covariance, size=(2, 4000))
    outliers = rng.normal([150, -150], 5, size=(2000, 2))
    groups = {
        "clean": inliers[0],
        "dirty": np.concatenate([inliers[1], outliers]),
        "few": outliers[:9],
    }
    points = pa.Table.from_pylist(
        [{"group": key, "x": x} for key in groups for x in groups[key]]
    )

    actual = fit_robust_covariance(
        materialize(spark.createDataFrame(points)), 2, min_points=10
    ).collect()
    assert {row.group for row in actual} == {"clean", "dirty"}
    for row in actual:
        assert row.center == pytest.approx([10, -20], abs=2)
        estimated = np.linalg.inv(np.reshape(row.precision, (2, 2)))
        assert estimated == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_agree_with_sample_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    joined_df = queries.quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    confusion_matrix = to_multiset(
        joined_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
