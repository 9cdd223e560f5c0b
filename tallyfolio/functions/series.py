"""Compact encoding of up to a month of daily values in a single struct, with direct as-of lookups.

A series holds the non-null ``values`` in date order and a ``days`` bitmask of the days with a stored value, where
bit 0 is the first day. Prices on days one, two and five are encoded as ``([10, 11, 12], 0b10011)``. The number of set
bits through a given day is the 1-based index of its latest value: day four has two set bits, so its value is 11.

Consecutive duplicates are dropped, so a slowly changing field typically stores one value per month. A full-month
series also has a ``stated`` bitmask of all days with a non-null value, used to find the first observation in a slice.

Day arguments are SQL expressions for the offset from the first day of the series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, get, lit, struct

from tallyfolio.functions.columns import evaluate_once


def collect_series(value: str, day: str) -> Column:
    """Aggregate: encode a column as a series. Rows must fall within one month, with at most one row per ``day``."""
    non_null_filter = f"FILTER (WHERE {value} IS NOT NULL)"
    observations = expr(
        f"sort_array(collect_list(struct(1L << ({day}) AS bit, {value} AS value)) {non_null_filter})"
    )

    def drop_consecutive_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["value"].eqNullSafe(
                get(entries, index - 1)["value"]
            ),
        )

    def encode_entries(entries: Column) -> Column:
        days_mask = aggregate(
            entries["bit"], lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )
        return struct(entries["value"].alias("values"), days_mask.alias("days"))

    series = evaluate_once(
        evaluate_once(observations, drop_consecutive_duplicates), encode_entries
    )
    return series.withField("stated", expr(f"bit_or(1L << ({day})) {non_null_filter}"))


def slice_series(series: str, start_day: str, end_day: str) -> Column:
    """Slice a full-month series from ``start_day`` to ``end_day`` inclusive, rebased to begin on ``start_day``."""
    stated_mask = (
        f"({_mask_through_day_sql(series, end_day, 'stated')} >> ({start_day}))"
    )
    # x & -x isolates the lowest set bit, which is the first observation in the slice.
    days_mask = f"(({_mask_through_day_sql(series, end_day)} >> ({start_day})) | ({stated_mask} & -{stated_mask}))"
    values = f"slice({series}.values, {_count_through_day_sql(series, end_day)} - bit_count({days_mask}) + 1, bit_count({days_mask}))"
    return _build_series(values, days_mask)


def value_as_of(series: str, day: str) -> Column:
    """Return the latest value on or before ``day``, or null if none. ``day`` may be -1, the day before the series."""
    return expr(f"get({series}.values, {_count_through_day_sql(series, day)} - 1)")


def last_value(series: str) -> Column:
    """Return the last value of a series, or null if it is empty."""
    return expr(f"try_element_at({series}.values, -1)")


def _build_series(values: str, days_mask: str) -> Column:
    return expr(f"named_struct('values', {values}, 'days', {days_mask})")


def _mask_through_day_sql(series: str, day: str, mask_field: str = "days") -> str:
    return f"({series}.{mask_field} & ((1L << ({day} + 1)) - 1))"


def _count_through_day_sql(series: str, day: str) -> str:
    return f"bit_count({_mask_through_day_sql(series, day)})"
