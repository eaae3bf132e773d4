"""End-to-end tests that run the pipeline stages in order on synthetic documents."""

from collections import Counter

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library_encoder,
    generate_text,
    split_words,
)


def write_tables(spark, directory, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 80 + n), "en", "web" if n % 4 else "books")
        for n in range(120)
    ]
    toxic = [(n, generate_text(n, 90) + " zorg", "en", "web") for n in range(200, 240)]
    low_quality = [(300, generate_text(300, 90).replace(" ", "### "), "en", "web")]
    duplicates = [
        (400, clean[0][1].lower() + " end", "en", "web"),
        (401, *clean[1][1:]),
    ]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic[:30]]
    input_dir = write_tables(
        spark,
        tmp_path,
        EDGE_CASE_DOCUMENTS + clean + toxic + low_quality + duplicates,
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    *filtered, mixed, packed = (df.collect() for df in stage_dfs)
    ids_by_stage = [Counter(row.doc_id for row in rows) for rows in filtered]
    assert [
        sorted((before - after).elements())
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        [row[0] for row in toxic],
        [-5, -4, -3, -2, 300, 1 << 62],
        [400, 401, 9003, 9004],
    ]

    before, after = Counter(), Counter()
    for word_counts, rows in ((before, filtered[-1]), (after, mixed)):
        for row in rows:
            word_counts[row.source] += len(split_words(row.text))
    assert after["books"] == 3 * before["books"] and after.total() == before.total()

    encode = library_encoder("word_bpe_49k.json")
    assert sum(piece.length for piece in packed) == sum(
        len(encode(row.text)) + 1 for row in mixed
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
