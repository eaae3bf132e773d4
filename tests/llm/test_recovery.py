"""Tests that results are unchanged when a task fails after producing its output and is retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tallyhouse.llm import queries
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.archived_pages,
        queries.packed_pieces,
        queries.source_mixture,
        queries.near_duplicate_texts,
    ],
)
def test_task_retry_is_idempotent(spark, data_dir, tmp_path, monkeypatch, query):
    input_dir = str(Path(data_dir).with_name("sf0.001"))
    failure_marker = tmp_path / "lost"
    baseline_df = query(spark, input_dir)
    expected = to_multiset(baseline_df)
    original_map_in_arrow = type(baseline_df).mapInArrow

    def map_with_injected_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                failure_marker.touch()
                raise OSError(
                    "This attempt is lost, with its files written and its rows sent."
                )

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", map_with_injected_failure)
    assert to_multiset(query(spark, input_dir)) == expected
    assert expected and failure_marker.exists()
