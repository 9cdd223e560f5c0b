"""Date and timestamp helpers. All timestamps are ``timestamp_ntz``, so results don't depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    datediff,
    explode,
    expr,
    floor,
    last_day,
    lit,
    month,
    sequence,
    substring,
    transform,
    trunc,
    when,
    year,
)

from tallyfolio.functions.columns import ColumnOrName, to_column

DAY_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Epoch seconds at the start of year 1 and the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def previous_day(day: date) -> date:
    """Return the day before ``day``, which is the last day covered by a report run on ``day``."""
    return day - timedelta(days=1)


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, including ``date.min``."""
    return lit(day.isoformat()).cast("date")


def parse_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Parse ``text`` as a timestamp, or return null unless it fully matches ``pattern`` and is a valid timestamp."""
    return when(
        to_column(text).rlike(rf"^(?:{pattern})\z"),
        to_column(text).try_cast("timestamp_ntz"),
    )


def wall_clock(iso_text: ColumnOrName) -> Column:
    """Parse the local time from an ISO 8601 string, truncated to seconds.

    The UTC offset is intentionally ignored: a trade is dated in the account owner's local time.
    """
    is_well_formed = to_column(iso_text).rlike(f"^{DAY_PATTERN}T{TIME_PATTERN}")
    return when(is_well_formed, substring(iso_text, 1, 19).try_cast("timestamp_ntz"))


def from_epoch_millis(millis: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to local time in ``zone``, floored to seconds; null outside years 1 to 9999."""
    seconds = floor(to_column(millis) / 1000)
    valid_seconds = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds.cast("bigint"))
    utc_timestamp = lit("1970-01-01").cast("timestamp_ntz") + valid_seconds * expr(
        "INTERVAL 1 SECOND"
    )
    return (
        utc_timestamp
        if zone == "UTC"
        else convert_timezone(lit("UTC"), lit(zone), utc_timestamp)
    )


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_number(day: ColumnOrName) -> Column:
    """Return the month as a ``yyyyMM`` integer, such as 202406."""
    return year(day) * 100 + month(day)


def is_month_end(day: ColumnOrName) -> Column:
    """Return whether ``day`` is the last day of its month."""
    return to_column(day) == last_day(day)


def explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generator: emit one row per day from ``start`` to ``end`` inclusive, or no rows if ``end`` is earlier."""
    return explode(when(to_column(start) <= to_column(end), sequence(start, end)))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_starts(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the first day of each month, from the month of ``start`` through the month of ``end``."""
    month_diff = calendar_months_between(start, end)
    months = transform(
        sequence(lit(0), month_diff),
        lambda offset: add_months(month_start(start), offset),
    )
    return when(month_diff >= 0, months)


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generator: emit one row per element of ``month_starts``."""
    return explode(month_starts(start, end))


def span_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate: count days from the earliest ``start`` to the latest ``end``, gaps included. A single day gives 0."""
    return datediff(F.max(end), F.min(start))
