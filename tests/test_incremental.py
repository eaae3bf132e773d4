"""Tests that incremental job output is independent of input batching, ordering and replays."""

import re
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.incremental import derived
from tallyhouse.incremental.ledger import Ledger
from tallyhouse.plans.silver import clean_merchants
from tests.comparing import to_sorted_tuples
from tests.rows import at, payment, write_landing


def test_scheduled_runs_preserve_update_that_arrives_before_its_payment(
    spark, tmp_path
):
    landing_dir = write_landing(
        tmp_path / "landing",
        raw_transactions=[payment("t1"), payment("late", ingested_at=at(days=2))],
        transaction_updates=[
            payment("late", update_id=1, amount=5.0, status="Refunded")
        ],
    )
    path_args = ["--landing", landing_dir, "--ledger", str(tmp_path)]
    for cutoff in (at(days=1), at(days=2), at(days=2)):
        cli.main(["catch-up", *path_args, "--until", cutoff.isoformat()])

    totals_df = derived.read_merchant_totals(
        Ledger(spark, str(tmp_path)).merchant_totals
    )
    assert to_sorted_tuples(totals_df) == [("m1", 2, 100.0, 5.0, 0.0)]


def count_files_scanned(df) -> int:
    """Sum the ``numFiles`` metric across the scan nodes in the physical plan of ``df``."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    total = 0
    for scan in map(scans.apply, range(scans.size())):
        scan.inputRDD()
        total += scan.metrics().apply("numFiles").value()
    return total
