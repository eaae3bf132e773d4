"""Tests for file I/O, warehouse tables and scratch storage."""

import gzip
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.session import temporary_settings
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.feeds import read_feed_lines, write_feed_files
from tallyhouse.sources.scratch import (
    materialize_and_cleanup,
    materialize,
    scratch_folder,
)
from tallyhouse.sources.warehouse import UnfinishedTableError, Warehouse
from tests.comparing import to_sorted_tuples
from tests.rows import at, make_landing_df, make_feed_lines


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*",\"\\\t\n\r #'aé₹𝔪\x00\ufeff", "\r\n", '""', "\\N", "null"]
    texts = [None, "", "name", "x" * 100_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)]
    df = spark.createDataFrame(
        [(text, rng.random() * 1e9, date(2024, 2, 29), text) for text in texts]
        + [(None,) * 4],
        "name string, share double, day date, note string",
    )
    export_dir = str(tmp_path / "export")
    write_csv(spark.range(5), export_dir)
    write_csv(df, export_dir)

    expected = to_sorted_tuples(df)
    actual = to_sorted_tuples(read_csv(spark, export_dir, df.schema))
    assert set(expected) - set(actual) == set()
    assert actual == expected


def test_feed_file_round_trip_preserves_lines(spark, tmp_path):
    lines_by_file = {
        name: ["{}", "", ' {"é":1}\r', "{}"] for name in ("007", "_a b+%20=/.jsonl", "")
    }
    archive_df = make_landing_df(
        spark, "merchant_feed_lines", make_feed_lines(lines_by_file)
    )
    write_feed_files(archive_df.repartition(3), str(tmp_path / "feed"))
    actual_df = read_feed_lines(spark, str(tmp_path / "feed"))
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(archive_df.drop("line_id"))


def test_reads_uncompressed_and_gzip_feed_files(spark, tmp_path):
    (tmp_path / "a b+é%41.jsonl").write_text("{}\n\n[]")
    (tmp_path / "c.jsonl.gz").write_bytes(gzip.compress(b"{}\n"))
    assert to_sorted_tuples(read_feed_lines(spark, str(tmp_path))) == [
        ("a b+é%41.jsonl", ""),
        ("a b+é%41.jsonl", "[]"),
        ("a b+é%41.jsonl", "{}"),
        ("c.jsonl.gz", "{}"),
    ]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_rows_schema_and_partitions(spark, tmp_path, table_format):
    warehouse = Warehouse(spark, str(tmp_path), table_format)
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace(
            "gold", "t", spark.sql("SELECT 1 AS part, 'a' AS old"), ["part"]
        )
        stored_df = warehouse.replace(
            "gold", "t", spark.sql("SELECT 2 AS part, 7 AS new"), ["part"]
        )

    assert to_sorted_tuples(stored_df) == [(2, 7)]
    assert warehouse.read("gold", "t").toArrow().to_pylist() == [{"part": 2, "new": 7}]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def run_failing_write() -> None:
        with pytest.raises(Exception, match="lost"):
            warehouse.replace(
                "gold", "t", spark.range(3).select(raise_error("lost").cast("int"))
            )

    run_failing_write()
    with pytest.raises(UnfinishedTableError):
        warehouse.read("gold", "t")
    warehouse.replace("gold", "t", spark.range(2))
    run_failing_write()
    assert warehouse.read("gold", "t").toArrow().to_pylist() == [{"id": 0}, {"id": 1}]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "x")
    second_dir = scratch_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and Path(first_dir).parent == Path(checkpoint_dir)


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    existing_dir = scratch_folder(spark, "x")
    intermediate_dirs = []

    def compute():
        intermediate_dirs.append(scratch_folder(spark, "x"))
        return materialize(spark.range(3))

    assert materialize_and_cleanup(spark, compute).count() == 3
    assert (
        Path(urlparse(existing_dir).path).exists()
        and not Path(urlparse(intermediate_dirs[0]).path).exists()
    )
