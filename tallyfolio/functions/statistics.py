"""Statistical aggregates that return null for constant series instead of an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyfolio.functions.columns import ColumnOrName


def has_variation(value: ColumnOrName, tolerance: float) -> Column:
    """Aggregate: return whether the range of the values is at least ``tolerance``, which requires two or more rows."""
    return F.max(value) - F.min(value) >= tolerance


def pearson(x: ColumnOrName, y: ColumnOrName, tolerance: float) -> Column:
    """Aggregate: return the Pearson correlation of two non-null series, or null if either is constant.

    Spark's ``corr`` raises a divide-by-zero error on a constant series, even when guarded by a condition.
    """
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
    return when(has_variation(x, tolerance) & has_variation(y, tolerance), clamped)


def slope(y: ColumnOrName, x: ColumnOrName, tolerance: float) -> Column:
    """Aggregate: return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_variation(x, tolerance), try_divide(covar_pop(x, y), var_pop(x)))
