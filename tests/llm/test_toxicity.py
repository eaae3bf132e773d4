"""Tests for toxicity classification on held-out data. All toxic terms are synthetic."""

import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm import noisy_or, queries, toxicity
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

INSULTS = ["zorg", "wrxl", "qüxvyz"]


def make_labelled_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(5, 200)).split(" ")
    if is_toxic := seed % 6 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words), int(is_toxic)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS + [(n, make_labelled_text(n)[0]) for n in range(600)]
    )
    edge_case_labels = [
        (None, 1),
        (-5, 0),
        (-4, None),
        (9003, 0),
        (9003, 0),
        (123456, 1),
    ]
    labels_df = make_labels_df(
        spark, edge_case_labels + [(n, make_labelled_text(n)[1]) for n in range(600)]
    )
    return train_toxicity(docs_df, labels_df, per_class=300)


def test_classifies_unseen_documents(spark, model):
    unseen = {n: make_labelled_text(n) for n in range(1000, 1300)}
    scored_df = score_toxicity(
        documents(spark, [(n, text) for n, (text, _) in unseen.items()]), model
    )
    assert {row.doc_id: int(row.score >= 0.5) for row in scored_df.collect()} == {
        n: label for n, (_, label) in unseen.items()
    }


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = f"😀 {generate_text(1, 30_000)}\nSö “ZORG” to you! Fine. A wrxl"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.sentences] == [
        "Sö “ZORG” to you",
        "A wrxl",
    ]
    first, second = (1 - span.score for span in row.sentences)
    assert 1 - row.score == pytest.approx(first * second, rel=0.01)


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score < 0.05 and row.sentences == [] for row in scored_rows)
    assert to_multiset(
        drop_toxic(documents(spark, [*EDGE_CASE_DOCUMENTS, (9003, "zorg")]), model)
    ) == to_multiset(docs_df)


@pytest.mark.parametrize("rows", [[], [(1, 1)]])
def test_insufficient_labels_produce_model_without_features(spark, rows):
    empty_model = train_toxicity(
        documents(spark, [(n, "zorg") for n, _ in rows]), make_labels_df(spark, rows)
    )
    assert len(empty_model.cues) == 0
    assert score_toxicity(documents(spark, [(2, "a")]), empty_model).first().score < 0.5
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def train_model(spark, examples: list[tuple[str, int]], **options):
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_labels_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    return train_toxicity(docs_df, labels_df, **options)


def assert_same_model(actual, expected):
    assert actual.cues.tolist() == expected.cues.tolist() != []
    assert actual.weights == pytest.approx(expected.weights)
    assert actual.leak == pytest.approx(expected.leak)


@pytest.mark.parametrize("ending", ["", "Copy {}."], ids=["exact", "near"])
def test_detects_rare_toxic_term_despite_duplicated_long_toxic_documents(spark, ending):
    examples = [make_labelled_text(n) for n in range(600)]
    examples += [(f"{generate_text(n, 30)} vlorp", 1) for n in range(600, 606)]
    for group in "xyz":
        long_text = ". ".join(f"{group}{n}q {group}{n}r" for n in range(1000))
        examples += [(f"{long_text}. Zorg. {ending.format(n)}", 1) for n in range(30)]

    unseen_df = documents(
        spark, [(1, f"{generate_text(700, 30)} vlorp"), (2, generate_text(700, 30))]
    )
    assert [
        row.doc_id
        for row in drop_toxic(unseen_df, train_model(spark, examples)).collect()
    ] == [2]


def test_training_deduplicates_examples_using_majority_label(spark):
    examples = [make_labelled_text(n) for n in range(300)]
    duplicates = [examples[0], examples[1]] * 200 + [
        (examples[0][0], 0),
        (examples[1][0], 1),
    ]
    model_with_duplicates = train_model(spark, duplicates + examples, per_class=40)
    assert_same_model(model_with_duplicates, train_model(spark, examples, per_class=40))


def test_distributed_training_matches_local_training(spark, as_if_large, monkeypatch):
    # Each gradient step runs a Spark job, and a few steps are enough to compare the two modes.
    monkeypatch.setattr(noisy_or, "_STEPS", 10)
    examples = [make_labelled_text(n) for n in range(300)]
    local_model = train_model(spark, examples, per_class=100)
    monkeypatch.setattr(toxicity, "_PLACES_AT_ONCE", 10)
    assert_same_model(train_model(spark, examples, per_class=100), local_model)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{larger_data_dir}/labels.parquet")
    scored_rows = (
        queries.toxicity_scores(spark, larger_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )

    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    baseline_model, flipped_model = (
        queries.train_toxicity_model(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert baseline_model.cues.tolist() == flipped_model.cues.tolist()
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()
