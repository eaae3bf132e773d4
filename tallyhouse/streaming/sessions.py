"""Incremental sessionization of customer payment events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.analytics.sessions import (
    merge_partial_sessions,
    build_partial_sessions,
    with_spend,
)
from tallyhouse.functions.times import MINUTE
from tallyhouse.streaming.events import event_time_watermark
from tallyhouse.streaming.sinks import IncrementalResultTable, cached, for_each_batch


def maintain_sessions(
    events: DataFrame, sessions: IncrementalResultTable, gap_seconds: int = 30 * MINUTE
) -> DataStreamWriter:
    """Maintain a table of sessions. A late event can extend a session or merge two sessions.

    Spark's ``session_window`` would not emit a session until a day after it ends, and would
    shuffle all of a customer's events to one task. Instead, each micro-batch is merged with the
    open sessions.
    """

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch_df, gap_seconds)) as batch_sessions:
            session_end = unix_seconds("last_payment_at")
            is_closed = session_end + gap_seconds < event_time_watermark(
                batch_sessions, session_end
            )
            partial_sessions = sessions.with_open_rows(batch_id, batch_sessions)
            sessions.write(
                batch_id,
                merge_partial_sessions(partial_sessions, gap_seconds),
                is_closed,
            )

    return for_each_batch(events, sessions.folder, update_sessions)


def read_sessions(sessions: IncrementalResultTable) -> DataFrame:
    """Return all sessions, including those still open."""
    return with_spend(sessions.read())
