"""Streaming tests for late events and crashes between the sink write and the checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from tallyhouse.plans.inputs import load_merchants
from tallyhouse.schemas import LANDED_TABLES
from tallyhouse.sources.landing import read_landed
from tallyhouse.streaming import layers, sessions, streaks, windows
from tallyhouse.streaming.events import get_on_time_events
from tallyhouse.streaming.running import process_available_data, replay_tables
from tallyhouse.streaming.sinks import IncrementalResultTable
from tests.comparing import assert_matches_reference, to_sorted_tuples
from tests.rows import at, make_landing_df, make_feed_lines, payment


class ManualStreamSource:
    """A file-based streaming source for a landing table, with rows appended on demand."""

    def __init__(self, spark, base_dir, table: str):
        self._spark = spark
        self._table = table
        self._folder = base_dir / table
        self._folder.mkdir()
        self.stream = spark.readStream.schema(LANDED_TABLES[table]).parquet(
            str(self._folder)
        )

    def deliver(self, *rows: dict) -> None:
        make_landing_df(self._spark, self._table, rows).write.parquet(
            str(self._folder), mode="append"
        )


@pytest.fixture
def inbox(spark, tmp_path) -> ManualStreamSource:
    return ManualStreamSource(spark, tmp_path, "raw_transactions")


@pytest.fixture
def crash_and_resume(spark, monkeypatch):
    """Run a stream that crashes once after writing each micro-batch, forcing a replay on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise OSError("power cut")

        return original_foreach_batch(writer, process_then_crash)

    def run(writer: DataStreamWriter) -> None:
        with pytest.raises(StreamingQueryException, match="power cut"):
            process_available_data(spark, writer)
        process_available_data(spark, writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


def test_ingests_exactly_once_and_quarantines_malformed_lines(spark, tmp_path):
    source = ManualStreamSource(spark, tmp_path, "transaction_feed_lines")
    writers = layers.ingest_lines(source.stream, "transactions", str(tmp_path))
    lines = make_feed_lines({"f": ['{"amount":1}', "[1]", "", '{"amount":1}', '{"cut']})
    for batch in (lines[:2], lines[2:], []):
        source.deliver(*batch)
        process_available_data(spark, *writers)

    bronze_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("bronze", "quarantine")
    )
    assert to_sorted_tuples(bronze_df.select("line_id", "amount")) == [
        (0, 1.0),
        (30, 1.0),
    ]
    assert to_sorted_tuples(quarantine_df.select("reason")) == [
        ("invalid_json",),
        ("not_an_object",),
    ]


def test_compacts_finalized_rows_across_batches(spark, tmp_path):
    table = IncrementalResultTable(spark, str(tmp_path), fan_in=2)
    for batch_id in range(5):
        table.write(
            batch_id, spark.range(batch_id, batch_id + 2, 1, 1), col("id") == batch_id
        )
    assert to_sorted_tuples(table.read()) == [(n,) for n in range(6)]
    assert len(table.read().inputFiles()) == 2


def test_late_event_merges_two_sessions(spark, tmp_path, inbox, crash_and_resume):
    table = IncrementalResultTable(spark, str(tmp_path / "sessions"))
    writer = sessions.maintain_sessions(get_on_time_events(inbox.stream), table)
    now = at(hours=24, minutes=30)
    inbox.deliver(
        *(payment(str(ts), ts) for ts in (at(days=-9), at(), at(hours=1), now))
    )
    crash_and_resume(writer)
    assert sessions.read_sessions(table).count() == 4

    inbox.deliver(payment("bridge", at(minutes=30), status="Failed", ingested_at=now))
    crash_and_resume(writer)
    assert to_sorted_tuples(sessions.read_sessions(table)) == [
        ("c1", at(days=-9), at(days=-9), 1, 0, 100.0),
        ("c1", at(), at(hours=1), 3, 1, 200.0),
        ("c1", now, now, 1, 0, 100.0),
    ]


def test_late_success_splits_failure_streak(spark, tmp_path, inbox, crash_and_resume):
    table = IncrementalResultTable(spark, str(tmp_path / "streaks"))
    writer = streaks.maintain_streaks(get_on_time_events(inbox.stream), table)
    event_times = [at(days=-300), at(days=-9), at(), at(hours=1), at(hours=2)]
    inbox.deliver(*(payment(str(ts), ts, status="Failed") for ts in event_times))
    crash_and_resume(writer)
    assert to_sorted_tuples(streaks.read_streaks(table)) == [
        ("c1", event_times[0], event_times[4], 5, 500, True)
    ]

    inbox.deliver(payment("tied with the third failure", ingested_at=at(hours=24)))
    crash_and_resume(writer)
    assert to_sorted_tuples(streaks.read_streaks(table)) == [
        ("c1", event_times[0], at(), 3, 300, False)
    ]


@pytest.mark.exhaustive
@pytest.mark.parametrize("batches", [1, 9])
def test_incremental_results_are_independent_of_batch_count(
    spark, tmp_path, awkward_dir, batches
):
    hourly_table, sessions_table, streaks_table = (
        IncrementalResultTable(spark, str(tmp_path / name)) for name in "abc"
    )

    def build_writers(stream_df):
        events_df = get_on_time_events(stream_df)
        return [
            windows.maintain_category_hours(
                events_df, load_merchants(spark, awkward_dir), hourly_table
            ),
            sessions.maintain_sessions(events_df, sessions_table),
            streaks.maintain_streaks(events_df, streaks_table),
        ]

    replay_tables(
        [read_landed(spark, awkward_dir, "raw_transactions")],
        "ingested_at",
        build_writers,
        batches,
    )
    results = {
        "stream_category_hourly_gmv": windows.read_hourly_category_metrics(
            hourly_table
        ),
        "stream_customer_sessions": sessions.read_sessions(sessions_table),
        "stream_failure_streaks": streaks.read_streaks(streaks_table),
    }
    for name, result_df in results.items():
        assert_matches_reference(result_df, awkward_dir, name)
