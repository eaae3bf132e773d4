"""Payment aggregates. Fixed-size buffers allow partial aggregation before the shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    raise_error,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import from_units, to_units
from tallyhouse.functions.predicates import has_status
from tallyhouse.rules import SUCCESS


def status_count(status: str) -> Column:
    """Count the rows with ``status``."""
    return count_if(has_status(status))


def status_units(status: str) -> Column:
    """Sum the amounts with ``status`` in exact fixed-point units, for further aggregation."""
    return F.sum(when(has_status(status), to_units(col("amount"))))


def status_amount(status: str) -> Column:
    """Sum the amounts with ``status``, returning 0 if there are none."""
    return from_units(status_units(status))


def gmv() -> Column:
    """Sum successful amounts (gross merchandise value) without converting or deducting refunds."""
    return status_amount(SUCCESS)


def total_units() -> Column:
    """Sum all amounts in exact fixed-point units."""
    return F.sum(to_units(col("amount")))


def mean_amount() -> Column:
    """Return the mean amount across all statuses."""
    return try_divide(from_units(total_units()), count("amount"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def value_with_top_count(
    column: str, counts: Mapping[str | int, Column], total: Column
) -> Column:
    """Return the value with the highest count: the lowest on a tie, null if all counts are 0.

    The query fails if ``counts`` sum to less than ``total``, since an unlisted value of ``column``
    could be the mode.
    """
    values = sorted(counts)
    count_array = array(*(counts[value] for value in values))
    max_count = array_max(count_array)
    count_sum = sum(map(zeroifnull, counts.values()))
    mode = element_at(lit(values), array_position(count_array, max_count).cast("int"))
    domain_error = raise_error(f"{column} has values other than {values}")
    return when(count_sum < total, domain_error).when(max_count > 0, mode)


def most_frequent(
    column: str, domain: Iterable[str | int], weight: Column | int = 1
) -> Column:
    """Return the mode of a column with a small, known domain, breaking ties by lowest value.

    Spark's ``mode`` keeps a map object for each group, which disables hash aggregation and
    code generation for the whole query. Using one counter per value avoids this.
    """
    observed, weight = col(column), lit(weight)
    counts = {value: F.sum(when(observed == value, weight)) for value in domain}
    return value_with_top_count(
        column, counts, F.sum(when(observed.isNotNull(), weight))
    )
