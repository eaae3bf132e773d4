"""Command-line interface: ``python -m tallyhouse <command>``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.incremental.ledger import Ledger
from tallyhouse.jobs.dashboard import REPORTS, dashboard
from tallyhouse.jobs.publish import export_marts
from tallyhouse.jobs.refresh import FullRefresh, undo_refresh
from tallyhouse.jobs.stages import STAGES, run_stage
from tallyhouse.schemas import MARTS
from tallyhouse.session import build_session
from tallyhouse.sources.landing import read_landed
from tallyhouse.sources.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.format)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(100, truncate=40)


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    refresh = FullRefresh(
        options.transactions, options.merchants, _open_warehouse(spark, options)
    )
    if options.resume:
        reports = refresh.resume(options.until)
    else:
        reports = refresh.run(options.run_time, options.until, options.start)
    for report in reports.values():
        report.show(truncate=False)


def _cmd_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    run_stage(options.name, _open_warehouse(spark, options), options.feeds).show(
        truncate=False
    )


def _cmd_undo(spark: SparkSession, options: argparse.Namespace) -> None:
    undo_refresh(_open_warehouse(spark, options))


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(dashboard(_open_warehouse(spark, options), options.only), options)


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    export_marts(
        spark, {name: warehouse.read("gold", name) for name in MARTS}, options.output
    )


def _cmd_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    landed = read_landed(spark, options.landing, "raw_transactions")
    updates = read_landed(spark, options.landing, "transaction_updates")
    ledger = Ledger(spark, options.ledger)
    ledger.catch_up(landed, updates, options.until)
    ledger.daily_trend.read().orderBy("transaction_date", ascending=False).show(7)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.landing), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Payment analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--warehouse", required=True, help="folder of the layer tables")
    common.add_argument(
        "--format", default="parquet", help="parquet, orc or a table format"
    )

    refresh = commands.add_parser(
        "refresh", parents=[common], help="rebuild all layers from feeds"
    )
    refresh.add_argument(
        "--transactions", required=True, help="folder of JSON Lines files"
    )
    refresh.add_argument(
        "--merchants", required=True, help="folder of JSON Lines files"
    )
    refresh.add_argument(
        "--start", choices=STAGES, default=STAGES[0], help="first stage to run"
    )
    refresh.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    mode = refresh.add_mutually_exclusive_group()
    mode.add_argument(
        "--run-time", type=datetime.fromisoformat, help="lineage time; default now"
    )
    mode.add_argument("--resume", action="store_true", help="continue the last run")
    refresh.set_defaults(run=_cmd_refresh)

    stage = commands.add_parser("stage", parents=[common], help="run one stage alone")
    stage.add_argument("name", choices=STAGES)
    stage.add_argument(
        "--feeds",
        nargs=2,
        default=(),
        metavar=("TRANSACTIONS", "MERCHANTS"),
        help="for bronze",
    )
    stage.set_defaults(run=_cmd_stage)

    undo = commands.add_parser("undo", parents=[common], help="undo the last refresh")
    undo.set_defaults(run=_cmd_undo)

    report = commands.add_parser(
        "report", parents=[common], help="report from the stored marts"
    )
    report.add_argument("--only", nargs="+", choices=REPORTS, default=list(REPORTS))
    report.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    report.set_defaults(run=_cmd_report)

    export = commands.add_parser(
        "export", parents=[common], help="write the marts as CSV"
    )
    export.add_argument("--output", required=True, help="folder for the CSV files")
    export.set_defaults(run=_cmd_export)

    catch_up = commands.add_parser(
        "catch-up", help="take in new payments and corrections"
    )
    catch_up.add_argument(
        "--landing", required=True, help="folder of the landed Parquet tables"
    )
    catch_up.add_argument(
        "--ledger", required=True, help="folder of the tables to keep current"
    )
    catch_up.add_argument(
        "--until",
        required=True,
        type=datetime.fromisoformat,
        help="time of the last complete load",
    )
    catch_up.set_defaults(run=_cmd_catch_up)

    query = commands.add_parser("query", help="run one query on a landing folder")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--landing", required=True, help="folder of the landed Parquet tables"
    )
    query.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    query.set_defaults(run=_cmd_query)

    commands.add_parser("list", help="describe the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so failures exit with a non-zero status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options.run(build_session(f"tallyhouse {options.command}"), options)
