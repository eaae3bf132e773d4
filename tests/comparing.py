"""Helpers for comparing Spark results with reference SQL queries and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_sql_definition
from tallyhouse.schemas import LANDED_TABLES

_AUDIT_TIMESTAMP_COLUMNS = {"ingested_at", "transformed_at", "enriched_at"}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for table in LANDED_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_query(
    data_dir: Path | str, name: str, select_sql: str = "SELECT * FROM it"
) -> pa.Table:
    """Run ``select_sql`` against the named reference query, which is exposed as the CTE ``it``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH it AS ({build_sql_definition(name)}) {select_sql}"
        ).to_arrow_table()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert ``data`` to an Arrow table with timezone-naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in to_arrow_table(data).columns)))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples sorted by all columns, with nulls last."""
    table = to_arrow_table(data)
    return to_tuples(
        table.sort_by([(name, "ascending") for name in table.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def assert_matches_reference(
    result: DataFrame | pa.Table,
    data_dir: Path | str,
    name: str,
    allow_empty: bool = False,
) -> None:
    """Assert that ``result`` matches the named reference query.

    Audit timestamps that the reference cannot reproduce are only checked to be non-null.
    """
    actual = to_arrow_table(result)
    expected = run_reference_query(data_dir, name)
    assert (
        allow_empty or expected.num_rows > 0
    ), f"These tables give {name} nothing to find"
    audit_cols = _AUDIT_TIMESTAMP_COLUMNS.intersection(actual.column_names).difference(
        expected.column_names
    )
    assert all(actual[column].null_count == 0 for column in audit_cols)
    assert_same_rows(actual.drop_columns(list(audit_cols)), expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
