"""Numeric helpers for money, quantities and ratios.

Amounts are decimals so that sums don't depend on row order; ratios are doubles. Overflow and division
by zero return null, so a single bad row can't fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, try_divide, when

from tallyfolio.functions.columns import ColumnOrName, to_column

MONEY = "decimal(24,6)"
PRICE = "decimal(18,6)"
QUANTITY = "decimal(18,6)"

_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\s*$"


def as_money(value: ColumnOrName) -> Column:
    """Cast to ``MONEY``, rounding half up to six decimal places."""
    return to_column(value).try_cast(MONEY)


def as_quantity(value: ColumnOrName) -> Column:
    """Cast to ``QUANTITY``, rounding half up to six decimal places."""
    return to_column(value).try_cast(QUANTITY)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum the non-null values, returning 0 instead of null if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: return ``total`` cast to ``MONEY``, optionally over only the rows matching ``where``."""
    return as_money(total(value if where is None else when(where, to_column(value))))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(to_column(part).cast("double") * 100, whole)


def round_percent(value: ColumnOrName) -> Column:
    """Round to two decimal places for reporting. Uses half-even rounding, so 0.125 becomes 0.12."""
    return rint(to_column(value) * 100) / 100


def parse_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse ``text`` as a finite decimal, or return null if it is invalid."""
    return when(
        to_column(text).rlike(_NUMBER_PATTERN), to_column(text).try_cast(decimal_type)
    )


def read_whole_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as an integer (``10`` or ``10.0``), or return null if it is invalid."""
    number = parse_decimal(text, "decimal(38,12)")
    return when(
        to_column(text).rlike(r"^-?\d+\z"), to_column(text).try_cast("bigint")
    ).when(number == floor(number), number.try_cast("bigint"))
