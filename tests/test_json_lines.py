"""Tests for strict JSON parsing against Python's parser. The corrupted lines are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.catalog import QUERIES
from tallyhouse.functions import json_text
from tallyhouse.plans import bronze
from tallyhouse.schemas import TRANSACTION_FEED
from tests.comparing import to_sorted_tuples
from tests.rows import make_arrow_table, make_landing_df, make_feed_lines

SAMPLES = [
    '{"a": 1}',
    ' {"a":"x\\"y\\\\","b":[1,{"c":null}],"a":-2.5e3}\t',
    '{"\\u00e9":true,"A":{"b":1,"b":2},"n":null,"s":"[1]","":"12"}',
    "{}",
    "[1, 2]",
    '[{"a":1}]',
    '"text"',
    "null",
    "12",
    json.dumps({"long": 'é"' * 100_000}),
]
EDGE_CASE_LINES = [
    '{"a":1} trailing',
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    '{"a":1},{"seal":"0"}]',
    '{"a":1},',
    '{"a":1,}',
    '{"a":[',
    '{"a":[{"b":1}',
    "{'a':1}",
    "{a:1}",
    '{"a" 1}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":1.}',
    '{"a":"\\x"}',
    '{"a":"tab\there"}',
    '{"a":1} // note',
    '\ufeff{"a":1}',
    '\xa0{"a":1}',
    "\xa0",
    "1,2",
    "",
]
JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean"}
JSON_TYPES |= {dict: "object", list: "array", type(None): "null"}


def generate_corrupted_json(rng: random.Random) -> str:
    chars = list(rng.choice(SAMPLES[:3]))
    for _ in range(rng.randint(1, 3)):
        index = rng.randrange(len(chars))
        chars[index : index + rng.randint(0, 1)] = rng.choice(["", *'{}[]",:\\ 0e-\r'])
    return "".join(chars)


def parse_with_python(text: str) -> tuple[bool, bool, dict | None]:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return False, False, None
    if not isinstance(value, dict):
        return True, False, None
    return True, True, {name: JSON_TYPES[type(field)] for name, field in value.items()}


def test_json_validation_matches_strict_python_parser(spark):
    rng = random.Random(0)
    lines = (
        SAMPLES + EDGE_CASE_LINES + [generate_corrupted_json(rng) for _ in range(5000)]
    )
    text_col = col("line_text")
    result_df = make_landing_df(
        spark, "merchant_feed_lines", make_feed_lines({"f": lines})
    ).select(
        text_col,
        json_text.is_json_value(text_col),
        json_text.parse_object(text_col).isNotNull(),
        json_text.infer_field_types(text_col),
    )
    assert [
        tuple(row)
        for row in result_df.collect()
        if row[1:] != parse_with_python(row[0])
    ] == []


def parse_with_spark(spark, lines: list[str], *columns: str) -> list[tuple]:
    parsed_df = bronze.parse_lines(
        make_landing_df(spark, "transaction_feed_lines", make_feed_lines({"f": lines}))
    )
    bronze_df = (
        bronze.to_bronze_records(parsed_df, TRANSACTION_FEED)
        .orderBy("line_id")
        .select(*columns)
    )
    return [tuple(row) for row in bronze_df.collect()]


def test_amounts_are_numbers_or_plain_decimal_strings(spark):
    amounts = {
        "12": 12.0,
        "1e2": 100.0,
        '" 12.5 "': 12.5,
        '"-3"': -3.0,
        "12345678.91": 12345678.91,
    }
    amounts |= dict.fromkeys(
        ['"1,200.00"', '"n/a"', '"NaN"', '"1d"', '""', "true", "[1]", "null"]
    )
    actual = parse_with_spark(
        spark, [f'{{"amount":{text}}}' for text in amounts], "amount"
    )
    assert actual == [(amount,) for amount in amounts.values()]


def test_field_names_are_case_sensitive_and_extra_fields_are_preserved(spark):
    line = '{"City":"x","city":"a","customer_id":1012312,"city":" \\u00e9\\n","fee":1,"fee":[2]}'
    assert parse_with_spark(
        spark, [line, "{}"], "city", "customer_id", "merchant_id", "extra_fields"
    ) == [
        (" é\n", "1012312", None, {"City": "x", "fee": "[2]"}),
        (None, None, None, {}),
    ]


def test_one_malformed_line_rejects_only_its_file(spark):
    files = {"sound": ["{}", "", " \t\r", "{}"], "broken": ["{}", "[]"], "blank": [""]}
    audit_df = bronze.audit_files(
        make_landing_df(spark, "transaction_feed_lines", make_feed_lines(files))
    )
    assert to_sorted_tuples(audit_df) == [
        ("blank", 1, 1, 0, "landed", 0),
        ("broken", 2, 0, 1, "rejected", 0),
        ("sound", 4, 2, 0, "landed", 2),
    ]


@pytest.mark.parametrize("parts", [1, 2])
def test_ingest_detects_malformed_lines_regardless_of_position(spark, tmp_path, parts):
    files = {f"first{n}": [line, "{}"] for n, line in enumerate(EDGE_CASE_LINES)}
    files |= {f"later{n}": ["{}", line] for n, line in enumerate(EDGE_CASE_LINES)}
    for table, rows in (
        ("transaction_feed_lines", make_feed_lines(files)),
        ("merchant_feed_lines", []),
    ):
        (table_dir := tmp_path / f"{table}.parquet").mkdir()
        for part in range(parts):
            pq.write_table(
                make_arrow_table(table, rows[part::parts]),
                table_dir / f"{part}.parquet",
            )

    report_df = QUERIES["feeds_to_bronze"](spark, str(tmp_path)).select(
        "file_name", "malformed_lines"
    )
    quarantine_df = (
        QUERIES["feed_line_quarantine"](spark, str(tmp_path))
        .groupBy("file_name")
        .count()
    )
    expected = sorted((name, 1) for name, lines in files.items() if all(lines))
    assert to_sorted_tuples(report_df.filter("malformed_lines > 0")) == expected
    assert to_sorted_tuples(quarantine_df) == expected
