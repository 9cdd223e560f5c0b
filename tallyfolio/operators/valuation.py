"""Mark-to-market valuation of positions.

A quote applies to an account only on days when it holds the security, and each quote field is forward-filled
from its last non-null value. A position opened on a day without a quote is therefore unpriced until its first
quote, and a reopened position starts with the stale values from its previous holding period.

``value_positions`` implements this rule directly on any table of daily positions: join quotes, forward-fill and
compute profit. It shuffles the daily rows, the largest table, twice. Reports produce the same rows in two steps
that avoid shuffling them: ``price_spans`` attaches quotes to each holding span, and ``value_days`` then explodes
the spans into daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    date_sub,
    greatest,
    lag,
    last,
    least,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tallyfolio.functions.columns import ColumnOrName, to_column
from tallyfolio.functions.dates import month_start
from tallyfolio.functions.numbers import as_money, percent
from tallyfolio.functions.series import (
    collect_series,
    slice_series,
    last_value,
    value_as_of,
)
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.operators.positions import (
    HOLDING_KEY,
    POSITION_COLUMNS,
    explode_spans_by_day,
    split_spans_by_month,
    build_daily_positions,
    build_security_spans,
    with_average_cost,
)
from tallyfolio.operators.quotes import QUOTE_FIELDS

_SECURITY_MONTH_KEY = ("isin", "month")


def attach_quotes(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each daily position to its same-day quote, leaving nulls where there is none.

    ``positions`` can be daily rows or spans. Spans are joined to quotes by month before being exploded into days,
    which avoids shuffling daily positions.
    """
    if "date" in positions.columns:
        return lookup_join(positions, daily, ["isin", "date"])
    quote = struct(*[name for name in daily.columns if name not in ("isin", "date")])
    monthly_quotes = _group_by_security_month(daily).agg(
        map_from_entries(collect_list(struct("date", quote))).alias("quotes")
    )
    daily_positions = build_daily_positions(
        lookup_join(
            split_spans_by_month(positions), monthly_quotes, _SECURITY_MONTH_KEY
        ),
        keep=["quotes"],
    )
    return daily_positions.withColumn("quote", try_element_at("quotes", "date")).select(
        *POSITION_COLUMNS, "quote.*"
    )


def forward_fill_quotes(positions: DataFrame) -> DataFrame:
    """Forward-fill each quote field with its last non-null value per account and security."""
    fill_window = (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return positions.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in QUOTE_FIELDS}
    )


def profit_money(price: ColumnOrName = "close_price") -> Column:
    """Return a position's value at ``price`` minus its net cash invested, or null if the price is null."""
    return as_money(col("quantity") * to_column(price) - col("buy_price"))


def with_profit(positions: DataFrame) -> DataFrame:
    """Add ``profit_money`` and ``profit_percent``, the profit as a percentage of the cash invested."""
    valuation = positions.withColumn("profit_money", profit_money())
    return valuation.withColumn("profit_percent", percent("profit_money", "buy_price"))


def value_positions(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the mark-to-market valuation of daily positions from any source."""
    return with_profit(forward_fill_quotes(attach_quotes(positions, daily)))


def price_spans(
    spans: DataFrame, daily: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Build a compact valuation by splitting spans at month ends and attaching the quotes needed to value each day.

    Each quote field adds two columns: ``quoted_<field>``, the series of values within the span, and
    ``opening_<field>``, the account's last known value before the span.
    """
    day_of_month = "dayofmonth(date) - 1"
    monthly_quotes = _group_by_security_month(daily).agg(
        *[collect_series(name, day_of_month).alias(name) for name in fields]
    )

    monthly_spans = split_spans_by_month(spans)
    start_offset = "datediff(first_day, month)"
    end_offset = "datediff(last_day, month)"
    quoted_cols = [
        slice_series(name, start_offset, end_offset).alias(f"quoted_{name}")
        for name in fields
    ]
    preceding_window = _holding_span_window().rowsBetween(Window.unboundedPreceding, -1)
    opening_cols = {
        f"opening_{name}": last(last_value(f"quoted_{name}"), ignorenulls=True).over(
            preceding_window
        )
        for name in fields
    }
    return (
        lookup_join(monthly_spans, monthly_quotes, _SECURITY_MONTH_KEY)
        .select(*monthly_spans.columns, *quoted_cols)
        .withColumns(opening_cols)
    )


def repartition_by_key_and_month(priced_spans: DataFrame, key: str) -> DataFrame:
    """Rebalance priced spans by ``key`` (account or security) and month, for daily aggregation per ``key``.

    Daily rows are then partially aggregated in the task that generates them, so only totals are shuffled. Spark
    splits skewed partitions across several tasks.
    """
    return priced_spans.hint("rebalance", key, "month")


def repartition_by_account_month(priced_spans: DataFrame) -> DataFrame:
    """Repartition priced spans by account and month so that daily aggregation needs no further shuffle.

    This requires grouping by ``get_daily_group_keys``. Each task streams its spans and holds only one month of
    totals per account-month.
    """
    return repartition_for_fanout(priced_spans, "account", "month")


def get_daily_group_keys(df: DataFrame) -> list[str]:
    """Return the account-day grouping keys, including ``month`` if present so Spark can reuse the partitioning."""
    return (
        ["account", "month", "date"] if "month" in df.columns else ["account", "date"]
    )


def value_days(
    priced_spans: DataFrame,
    fields: Sequence[str] = QUOTE_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode ``price_spans`` output into daily valuations with the quote ``fields`` and extra ``keep`` columns."""
    return _build_valuation_rows(
        explode_spans_by_day(with_average_cost(priced_spans)), fields, keep
    )


def value_period_ends(priced_spans: DataFrame) -> DataFrame:
    """Return valuation rows only for the last day of each span or month.

    The result includes all rows for every month end, the last report day and each account's last day, so
    reports on those dates don't need to generate the days in between.
    """
    return _build_valuation_rows(
        with_average_cost(priced_spans).withColumn("date", col("last_day")),
        QUOTE_FIELDS,
    )


def value_last_held_days(priced_spans: DataFrame) -> DataFrame:
    """Return valuation rows only for the last day an account held each security.

    The result includes all rows for the account's last day, and the row count doesn't grow with history length.
    """
    unbounded_window = _holding_span_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_last_held = priced_spans.withColumn(
        "last_held", F.max("last_day").over(unbounded_window)
    )
    return value_period_ends(with_last_held.filter(col("last_day") == col("last_held")))


def value_selected_days(priced_spans: DataFrame, selected_days: DataFrame) -> DataFrame:
    """Return valuation rows for ``selected_days`` (one row per account and date), including its extra columns."""
    in_span = col("date").between(col("first_day"), col("last_day"))
    matched_spans = lookup_join(
        priced_spans,
        selected_days.withColumn("month", month_start("date")),
        ["account", "month"],
        "inner",
        where=in_span,
    )
    extra_cols = [
        name for name in selected_days.columns if name not in POSITION_COLUMNS
    ]
    return _build_valuation_rows(
        with_average_cost(matched_spans), QUOTE_FIELDS, extra_cols
    )


def value_spans(priced_spans: DataFrame) -> DataFrame:
    """Compute ``min_profit``, ``max_profit`` and ``last_profit``, in percent, for each priced span.

    Quantity and cost are constant within a span, so profit extremes occur at price extremes and no daily rows
    are needed. With a negative cost, the lowest price gives the highest percentage.
    """
    first_price = coalesce(
        value_as_of("quoted_close_price", "0"), "opening_close_price"
    )
    prices = {
        "at_lowest": least(first_price, array_min("quoted_close_price.values")),
        "at_highest": greatest(first_price, array_max("quoted_close_price.values")),
        "last_profit": coalesce(
            last_value("quoted_close_price"), "opening_close_price"
        ),
    }
    profits = {
        name: percent(profit_money(price), "buy_price")
        for name, price in prices.items()
    }
    valuation = with_average_cost(priced_spans).withColumns(profits)
    return valuation.select(
        *[name for name in POSITION_COLUMNS if name != "date"],
        "first_day",
        "last_day",
        least("at_lowest", "at_highest").alias("min_profit"),
        greatest("at_lowest", "at_highest").alias("max_profit"),
        "last_profit",
    )


def price_holdings(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """Apply ``price_spans`` to each security's total across FIGIs, adding the prior day's as ``opening_quantity``."""
    is_contiguous = lag("last_day").over(_holding_span_window()) == date_sub(
        "first_day", 1
    )
    priced_spans = price_spans(
        build_security_spans(spans), daily, ("close_price", "asset_type")
    )
    return priced_spans.withColumn(
        "opening_quantity",
        when(is_contiguous, lag("quantity").over(_holding_span_window())),
    )


def compute_overnight_moves(
    priced_holdings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each holding's day-over-day gain due to price changes alone, from ``price_holdings`` output.

    Returns one row per account, security and date where it is held at a positive price on both that day and the
    day before. ``opening_value`` and ``gain`` use the previous day's quantity, so trades don't count as gains.
    """
    is_first_day = col("date") == col("first_day")
    daily_holdings = explode_spans_by_day(priced_holdings).select(
        *HOLDING_KEY,
        "date",
        *keep,
        _last_known_value("asset_type").alias("asset_type"),
        when(is_first_day, col("opening_quantity"))
        .otherwise(col("quantity"))
        .alias("units"),
        _last_known_value("close_price", days_back=1).alias("previous"),
        _last_known_value("close_price").alias("price"),
    )
    units = col("units")
    previous_price = col("previous")
    price = col("price")
    return daily_holdings.filter(
        units.isNotNull() & (previous_price > 0) & (price > 0)
    ).select(
        *HOLDING_KEY,
        "date",
        *keep,
        "asset_type",
        (units * previous_price).alias("opening_value"),
        (units * (price - previous_price)).alias("gain"),
    )


def _group_by_security_month(daily: DataFrame) -> GroupedData:
    # Repartition first because raw rows are cheaper to shuffle than partially aggregated lists.
    return (
        daily.withColumn("month", month_start("date"))
        .repartition(*_SECURITY_MONTH_KEY)
        .groupBy(*_SECURITY_MONTH_KEY)
    )


def _holding_span_window() -> WindowSpec:
    return Window.partitionBy(*HOLDING_KEY).orderBy("first_day", "last_day")


def _build_valuation_rows(
    daily_positions: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return with_profit(
        daily_positions.select(
            *POSITION_COLUMNS,
            *keep,
            *[_last_known_value(name).alias(name) for name in fields],
        )
    )


def _last_known_value(name: str, days_back: int = 0) -> Column:
    """Return the account's last known value of a quote field as of ``days_back`` days before the row's ``date``."""
    day_offset = f"datediff(date, first_day) - {days_back}"
    return coalesce(value_as_of(f"quoted_{name}", day_offset), f"opening_{name}")
