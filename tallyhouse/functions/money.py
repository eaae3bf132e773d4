"""Fixed-point arithmetic for monetary amounts.

Floating-point sums depend on row order, so their last digits can differ between runs or marts.
Amounts are therefore summed as integer *units* of 1e-8, which also allows a payment to be
retracted from a total without rounding error.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint

_UNIT = Decimal("1e-8")

TOTAL_UNITS_TYPE = "decimal(28,0)"


def to_units(amount: Column) -> Column:
    """Convert a payment amount, which must be below 1e10, to fixed-point units."""
    return rint(amount * float(1 / _UNIT)).cast("long").cast("decimal(18,0)")


def from_units(total: Column) -> Column:
    """Convert a total in fixed-point units to an amount. Null (an empty sum) becomes 0."""
    return coalesce(
        (total.cast(TOTAL_UNITS_TYPE) * lit(_UNIT)).cast("double"), lit(0.0)
    )


def sum_of_totals(total: Column) -> Column:
    """Sum pre-aggregated amounts deterministically, regardless of row order."""
    return coalesce(F.sum(total.cast("decimal(28,8)")).cast("double"), lit(0.0))


def round_for_ranking(total: Column | str) -> Column:
    """Round a monetary total to the precision used for ranking."""
    return F.round(total, 4)
