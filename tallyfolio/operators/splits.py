"""Validate the manually maintained list of stock splits and adjust historical trades to current units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    isnan,
    lead,
    lit,
    product,
    when,
)

from tallyfolio.functions.numbers import as_quantity, ratio
from tallyfolio.operators.joins import lookup_join


def validate_splits(splits: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each entry's validation error, or null if the entry is valid."""
    split_ratio = col("ratio")
    validation_error = (
        when(col("isin").isNull(), "no_isin")
        .when(col("date").isNull(), "no_date")
        .when(split_ratio.isNull(), "no_ratio")
        .when(
            isnan(split_ratio) | (F.abs(split_ratio) == float("inf")),
            "ratio_not_finite",
        )
        .when(split_ratio <= 0, "ratio_not_positive")
    )
    return splits.withColumn("problem", validation_error)


def split_schedule(splits: DataFrame) -> DataFrame:
    """Return the cumulative ``factor`` per ISIN and split date, for trades from ``valid_from`` through ``date``.

    A split also applies to trades on the split date, which is the last day in pre-split units. All valid entries
    are multiplied, including duplicate and future ones, because quotes are adjusted for all known splits.
    """
    valid_splits = validate_splits(splits).filter(col("problem").isNull())
    daily_splits = valid_splits.groupBy("isin", "date").agg(
        count("*").alias("entries"), product("ratio").alias("ratio")
    )
    date_desc_window = Window.partitionBy("isin").orderBy(desc("date"))
    return daily_splits.select(
        "isin",
        "date",
        date_add(lead("date").over(date_desc_window), 1).alias("valid_from"),
        "entries",
        "ratio",
        product("ratio").over(date_desc_window).alias("factor"),
    )


def with_split_factor(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``factor``, which converts units of the row's ISIN on ``date`` to current units, or null if no split applies.

    The schedule's date ranges don't overlap, so the join matches at most one per row.
    """
    ranges = split_schedule(splits).select(
        "isin", "valid_from", col("date").alias("valid_to"), "factor"
    )
    in_range = col("date").between(coalesce("valid_from", "date"), col("valid_to"))
    return lookup_join(df, ranges, ["isin"], where=in_range).drop(
        "valid_from", "valid_to"
    )


def adjust_for_splits(trades: DataFrame, splits: DataFrame) -> DataFrame:
    """Multiply ``count`` and divide ``unit_price`` by each trade's split ``factor``. Cash amounts are unchanged."""
    factor = col("factor")
    return with_split_factor(trades, splits).withColumns(
        {
            "count": when(factor.isNull(), col("count")).otherwise(
                as_quantity(col("count") * factor)
            ),
            "unit_price": ratio("unit_price", coalesce(factor, lit(1.0))),
            "factor": coalesce(factor, lit(1.0)),
        }
    )
