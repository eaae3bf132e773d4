"""Tests that every query handles empty input tables."""

import pytest

from tallyhouse.catalog import QUERIES
from tests.rows import write_landing

FIXED_ROW_COUNTS = {
    "bronze_to_silver": 2,
    "gold_to_marts": 5,
    "full_refresh": 10,
    "mart_executive_kpis": 1,
    "report_kpi_cards": 5,
    "dashboard_from_marts": 5,
    "raw_column_profile": 15,
}


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    result_df = QUERIES[name](spark, write_landing(tmp_path))
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
