"""Timestamp parsing and calendar expressions. All use UTC regardless of the session time zone."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    month,
    pmod,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from tallyhouse.rules import DAYTIME_SEGMENTS, NIGHT

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def _parse_strict(text: Column, time_format: str) -> Column:
    # Pre-check with a regex to avoid a parser exception for every row in a different format.
    template = re.escape(time_format.replace("'", "")).replace("yyyy", "(?!0000)yyyy")
    pattern = re.sub("[yMdHms]+", lambda match: f"[0-9]{{{len(match[0])}}}", template)
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X"))
    return when(text.rlike(rf"\A{pattern}\z"), utc_timestamp)


def parse_time(text: Column, formats: Mapping[str, str]) -> Column:
    """Parse ``text`` as a timestamp using the fixed-width ``formats``; null if none matches."""
    return coalesce(
        *(_parse_strict(text, time_format) for time_format in formats.values())
    )


def time_format_name(text: Column, formats: Mapping[str, str]) -> Column:
    """Return the name of the format :func:`parse_time` uses for ``text``; null if none matches."""
    return coalesce(
        *(
            when(_parse_strict(text, fmt).isNotNull(), name)
            for name, fmt in formats.items()
        )
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month of ``timestamp``."""
    return trunc(utc_date(timestamp), "month")


def months_apart(first: Column | str, last: Column | str) -> Column:
    """Return the number of calendar months from the date ``first`` to the date ``last``."""
    return (year(last) - year(first)) * 12 + month(last) - month(first)


def day_name(date: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(_DAY_NAMES), weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Check whether ``date`` is a Saturday or a Sunday; null for a null date."""
    return weekday(date) >= _DAY_NAMES.index("Saturday")


def time_segment(hour: Column) -> Column:
    """Map ``hour`` to its time-of-day segment. A null hour defaults to night."""
    segment_by_hour = [NIGHT] * 24
    for name, (first, last) in DAYTIME_SEGMENTS.items():
        segment_by_hour[first : last + 1] = [name] * (last + 1 - first)
    return coalesce(get(lit(segment_by_hour), hour), lit(NIGHT))
