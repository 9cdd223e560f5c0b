"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, max_by, struct, transform, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_expensive_columns(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but for expensive expressions such as text parsing. New columns are appended last.

    Predicate pushdown inlines a projection's expressions into downstream filters, re-evaluating them for every
    reference. Spark can't push those filters below a generator, so the columns are emitted by a single-row generator.
    """
    generator = inline(
        array(
            struct(
                *[expression.alias(name) for name, expression in expressions.items()]
            )
        )
    )
    return df.select(
        *[name for name in df.columns if name not in expressions], generator
    )


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate: return the last non-null ``value`` by ``order_by``. Plain ``max_by`` would return a trailing null."""
    return max_by(value, when(to_column(value).isNotNull(), to_column(order_by)))
