"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import has_definition
from tests.comparing import assert_matches_reference

QUERIES_WITH_REFERENCE = [name for name in QUERIES if has_definition(name)]
CORE_QUERY_PREFIXES = ("bronze_transactions", "gold_transactions", "mart_")
# These queries return no rows on the edge-case data. test_bounds.py covers non-empty results.
RARE_EVENT_QUERIES = [
    "unreliable_merchants",
    "dormant_merchants",
    "suspected_double_charges",
    "gateway_outage_episodes",
    "merchant_audience_overlap",
]


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name.startswith(CORE_QUERY_PREFIXES)
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in QUERIES_WITH_REFERENCE
    ],
)
def test_matches_reference_on_sample_data(spark, data_dir, name):
    assert_matches_reference(QUERIES[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_matches_reference_on_edge_case_data(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    assert_matches_reference(
        result_df, awkward_dir, name, allow_empty=name in RARE_EVENT_QUERIES
    )
