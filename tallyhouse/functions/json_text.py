"""Strict parsing of JSON Lines records.

Spark's parser stops after the first value and ignores the rest. To detect trailing text, each
line is wrapped in an array that ends with a sentinel, a hash of the line. The line is exactly
one value if the parsed array has two elements and the second is the sentinel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    transform_keys,
    transform_values,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only JSON whitespace."""
    return line.rlike(r"\A[ \t\r\n]*\z")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def parse_object(line: Column) -> Column:
    """Parse the line into a map of top-level fields; null unless it is exactly one JSON object.

    Strings are unescaped; other values keep their JSON text. Duplicate keys are preserved.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["seal"] == sentinel), get(items, 0)
        )

    return _let(parsed, unwrap)


def is_json_value(line: Column) -> Column:
    """Check whether the line is exactly one JSON value of any type."""
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',"'), sentinel, lit('"]'))
    position = array_position(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), sentinel
    )
    return position.eqNullSafe(2)


def field(record: Column, name: str) -> Column:
    """Return a field of a parsed object, taking the last value if the key is duplicated."""
    position_from_end = array_position(reverse(map_keys(record)), name).cast("int")
    return get(map_values(record), size(record) - position_from_end)


def extract_unknown_fields(record: Column, known_keys: Sequence[str] = ()) -> Column:
    """Return the fields not in ``known_keys``, keeping the last value of each duplicate key."""
    unknown = (
        map_filter(record, lambda key, _: ~key.isin(*known_keys))
        if known_keys
        else record
    )

    def deduplicate_keys(fields: Column) -> Column:
        reversed_keys = reverse(map_keys(fields))
        unique_entries = F.filter(
            reverse(map_entries(fields)),
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == index + 1,
        )
        has_duplicates = size(array_distinct(map_keys(fields))) < size(fields)
        return when(has_duplicates, map_from_entries(unique_entries)).otherwise(fields)

    return _let(unknown, deduplicate_keys)


def infer_field_types(line: Column) -> Column:
    """Map each top-level key to its JSON type; null if the line is not a JSON object."""

    def infer_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    # Parsing converts every value to text, so prefix strings with "s" first to identify them.
    prefixed = extract_unknown_fields(
        parse_object(regexp_replace(line, _STRING_TOKEN, '"s$1"'))
    )
    types = transform_values(prefixed, lambda _, value: infer_type(value))
    return transform_keys(types, lambda key, _: substr(key, lit(2)))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, allowing surrounding spaces; null for other text."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
