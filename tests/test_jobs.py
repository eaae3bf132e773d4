"""End-to-end tests for the batch jobs, including failure recovery."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.jobs import queries
from tallyhouse.jobs.enrich import GOLD_TABLE, enrich
from tallyhouse.jobs.publish import export_marts, read_exported_marts
from tallyhouse.jobs.refresh import FullRefresh, undo_refresh
from tallyhouse.schemas import FEEDS, MARTS
from tallyhouse.sources.warehouse import UnfinishedTableError, Warehouse
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    to_sorted_tuples,
    to_tuples,
)
from tests.rows import (
    START_TIME,
    at,
    make_feed_lines,
    make_merchant,
    payment,
    write_landing,
)

TABLES = [f"{layer}/{feed}" for layer in ("bronze", "silver") for feed in FEEDS]
TABLES += [f"gold/{name}" for name in (GOLD_TABLE, *MARTS)]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> list[str]:
    payments = [
        payment("t1"),
        payment("t1"),
        payment("t2", at(days=40)),
        payment("t3", ""),
    ]
    records = {
        "transactions": payments,
        "merchants": [make_merchant("m1"), make_merchant(None)],
    }
    feed_dirs = []
    for feed, rows in records.items():
        feed_dirs.append(tmp_path_factory.mktemp(feed))
        lines = (
            json.dumps({name: row[name] for name in FEEDS[feed].names}) for row in rows
        )
        (feed_dirs[-1] / "sound.jsonl").write_text("\r\n".join(lines))
        (feed_dirs[-1] / "broken.jsonl").write_text('{"merchant_id": "lost"}\n{"cut')
    return list(map(str, feed_dirs))


@pytest.fixture(scope="module")
def unbroken(spark, feeds, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("unbroken"))
    source_args = ["--transactions", feeds[0], "--merchants", feeds[1]]
    cli.main(
        [
            "refresh",
            *source_args,
            "--warehouse",
            root,
            "--run-time",
            START_TIME.isoformat(),
        ]
    )
    return Warehouse(spark, root)


def read_table_contents(warehouse: Warehouse) -> dict[str, list[str]]:
    tables = {name: pq.read_table(warehouse.path(*name.split("/"))) for name in TABLES}
    return {name: sorted(map(repr, to_tuples(table))) for name, table in tables.items()}


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, target_dir / "copy"))
    )


def get_table_versions(warehouse: Warehouse) -> list[int]:
    return [warehouse.edition(*name.split("/")) for name in TABLES]


def inject_write_failure(monkeypatch, failing_table: str) -> None:
    original_replace = Warehouse.replace

    def replace_or_fail(self, layer, table, *args):
        if f"{layer}/{table}" == failing_table:
            raise OSError("disk full")
        return original_replace(self, layer, table, *args)

    monkeypatch.setattr(Warehouse, "replace", replace_or_fail)


def test_refresh_summary_reports_row_counts_and_totals(feeds, unbroken):
    assert to_sorted_tuples(FullRefresh(*feeds, unbroken).summary()) == [
        ("bronze", "merchants", 2, None),
        ("bronze", "transactions", 4, None),
        ("gold", "customers_mart", 1, 300.0),
        ("gold", "executive_kpi_mart", 1, 300.0),
        ("gold", "gold_enriched_transactions", 3, 300.0),
        ("gold", "merchants_mart", 1, 300.0),
        ("gold", "payment_behavior_mart", 2, None),
        ("gold", "transaction_trend_mart", 3, 300.0),
        ("silver", "merchants", 1, None),
        ("silver", "transactions", 3, 300.0),
    ]


def test_audit_table_records_rejected_files(unbroken):
    audit_df = unbroken.read("audit", "transactions_files").select(
        "file_name", "status"
    )
    assert to_sorted_tuples(audit_df) == [
        ("broken.jsonl", "rejected"),
        ("sound.jsonl", "landed"),
    ]


def test_refresh_resumed_after_failures_matches_uninterrupted_run(
    spark, feeds, unbroken, tmp_path, monkeypatch
):
    refresh = FullRefresh(*feeds, Warehouse(spark, str(tmp_path)))

    def get_existing_tables() -> set[str]:
        return {name for name in TABLES if (tmp_path / name).exists()}

    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="merchants"
    ):
        inject_write_failure(patch, "silver/merchants")
        refresh.run(START_TIME)
    assert get_existing_tables() == set(TABLES[:3])
    bronze_files = set(tmp_path.glob("bronze/*/*"))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, f"gold/{GOLD_TABLE}")
        refresh.resume()
    assert get_existing_tables() == set(TABLES[:4])

    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="merchants_mart"
    ):
        inject_write_failure(patch, "gold/merchants_mart")
        refresh.resume()
    assert get_existing_tables() == set(TABLES) - {"gold/merchants_mart"}

    assert list(refresh.resume()) == ["marts"]
    assert refresh.resume() == {}
    assert set(tmp_path.glob("bronze/*/*")) == bronze_files
    assert read_table_contents(refresh.warehouse) == read_table_contents(unbroken)

    refresh.run(START_TIME, until="bronze")
    assert list(refresh.resume()) == ["silver", "gold", "marts"]
    assert read_table_contents(refresh.warehouse) == read_table_contents(unbroken)


def test_undo_rolls_back_consecutive_failed_refreshes(
    spark, feeds, unbroken, tmp_path, monkeypatch
):
    warehouse = copy_warehouse(unbroken, tmp_path)
    refresh = FullRefresh(*feeds, warehouse)
    inject_write_failure(monkeypatch, f"gold/{GOLD_TABLE}")
    for start_stage in ("bronze", "silver"):
        with pytest.raises(OSError):
            refresh.run(at(days=1), start=start_stage)
    assert get_table_versions(warehouse) == [2, 2, 3, 3] + [1] * 6

    for _ in range(2):
        cli.main(["undo", "--warehouse", warehouse.root])
        assert read_table_contents(warehouse) == read_table_contents(unbroken)
        assert refresh.resume() == {}
    with pytest.raises(FileNotFoundError):
        undo_refresh(Warehouse(spark, str(tmp_path)))


def test_single_stage_and_partial_refresh_rewrite_only_their_tables(
    feeds, unbroken, tmp_path
):
    warehouse = copy_warehouse(unbroken, tmp_path)
    cli.main(["stage", "gold", "--warehouse", warehouse.root])
    assert get_table_versions(warehouse) == [1] * 4 + [2] + [1] * 5
    assert list(FullRefresh(*feeds, warehouse).run(start="marts")) == ["marts"]
    assert get_table_versions(warehouse) == [1] * 4 + [2] * 6


def test_merchant_update_propagates_one_table_per_stage(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        raw_transactions=[payment("t1"), payment("t2")],
        raw_merchants=[make_merchant("m1")],
        merchant_feed_lines=make_feed_lines(
            {"f": ['{"merchant_id": "m1", "merchant_category": "fuel"}']}
        ),
    )
    actual = to_sorted_tuples(queries.stage_rerun(spark, landing_dir))
    table_totals = {
        "merchants": (1, None),
        GOLD_TABLE: (2, 200.0),
        "merchants_mart": (1, 200.0),
    }
    assert actual == sorted(
        (
            stage,
            table,
            "Fuel" if stage_index >= table_index else "Grocery",
            *table_totals[table],
        )
        for stage_index, stage in enumerate(["silver", "gold", "marts"])
        for table_index, table in enumerate(table_totals)
    )


def test_report_requires_only_its_source_mart(unbroken, tmp_path):
    shutil.copytree(
        f"{unbroken.root}/gold/merchants_mart", tmp_path / "gold/merchants_mart"
    )
    command = [
        "report",
        "--warehouse",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(UnfinishedTableError):
        cli.main(command)
    cli.main([*command, "--only", "report_top_categories"])
    assert to_tuples(pq.read_table(tmp_path / "out")) == [
        ("report_top_categories", "Grocery", 300, 1)
    ]


def test_exported_marts_match_warehouse_tables(spark, unbroken, tmp_path):
    cli.main(["export", "--warehouse", unbroken.root, "--output", str(tmp_path)])
    for name, mart_df in read_exported_marts(spark, str(tmp_path)).items():
        assert_same_rows(mart_df, unbroken.read("gold", name))


def test_export_raises_on_inconsistent_marts(spark, unbroken, tmp_path):
    marts = {name: unbroken.read("gold", name) for name in MARTS}
    marts["transaction_trend_mart"] = marts["transaction_trend_mart"].dropna()
    with pytest.raises(ValueError, match="different transactions"):
        export_marts(spark, marts, str(tmp_path))


def test_gold_can_be_partitioned(spark, unbroken, tmp_path):
    silver_dfs = [unbroken.read("silver", feed) for feed in FEEDS]
    report_df = enrich(
        *silver_dfs, Warehouse(spark, str(tmp_path)), partition_by=["transaction_month"]
    )
    assert to_tuples(report_df) == [(GOLD_TABLE, 3, 30)]
    assert len(list(tmp_path.glob("gold/*/*/transaction_month=*"))) == 3


def test_refresh_of_supplied_feeds_matches_reference(spark, data_dir, tmp_path):
    raw_tables = {
        f"raw_{feed}": [
            row | {"ingested_at": START_TIME}
            for row in run_reference_query(data_dir, f"bronze_{feed}").to_pylist()
        ]
        for feed in FEEDS
    }
    expected = run_reference_query(
        write_landing(tmp_path, **raw_tables), "mart_daily_trend"
    )
    assert_same_rows(queries.full_refresh_resume(spark, data_dir), expected)


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "mart_merchants" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "device_mapping",
            "--landing",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out"),
        run_reference_query(awkward_dir, "device_mapping"),
    )
