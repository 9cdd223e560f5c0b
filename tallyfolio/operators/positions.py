"""Derive account positions from trades.

A position changes only when it is traded, so holdings are stored as *spans*: one row per date range with
constant quantity and cost. The number of spans scales with the number of days with trades. Daily rows are
dozens of times more numerous, so spans are exploded as late as possible.

``buy_price`` is the net cash invested to date, not a price: a sale reduces it by the full proceeds, it can be
zero or negative, and it isn't reset when a position is closed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from tallyfolio.functions.dates import (
    previous_day,
    explode_days,
    month_start,
    calendar_months_between,
)
from tallyfolio.functions.numbers import (
    as_money,
    as_quantity,
    zero_if_null,
    ratio,
    total,
)
from tallyfolio.operators.joins import repartition_for_fanout

INSTRUMENT_COLUMNS = ("isin", "figi", "ticker", "instrument_type")
HOLDING_KEY = ("account", "isin")
POSITION_COLUMNS = (
    "account",
    "date",
    *INSTRUMENT_COLUMNS,
    "quantity",
    "buy_price",
    "avg_price",
)


def net_daily_trades(trades: DataFrame) -> DataFrame:
    """Net each account's trades per instrument and day, dropping trades with a null in any instrument column.

    After this step, the row count per account and instrument is bounded by the date range, whatever the trade volume.
    """
    return (
        trades.dropna(subset=INSTRUMENT_COLUMNS)
        .groupBy("account", "date", *INSTRUMENT_COLUMNS)
        .agg(
            count("*").alias("trades"),
            total("count").alias("net_count"),
            total("total_price").alias("balance_change"),
        )
    )


def compute_daily_net_flows(trades: DataFrame) -> DataFrame:
    """Return ``net_daily_trades`` with the end-of-day ``quantity`` and ``buy_price``."""
    return with_running_totals(net_daily_trades(trades))


def with_running_totals(netted_trades: DataFrame) -> DataFrame:
    """Add ``quantity`` and ``buy_price``, the running totals of ``net_count`` and negated ``balance_change``."""
    running_window = (
        Window.partitionBy("account", *INSTRUMENT_COLUMNS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # All downstream windows over a holding or its instruments reuse this partitioning.
    flows = repartition_for_fanout(netted_trades, *HOLDING_KEY)
    return flows.withColumns(
        {
            "net_count": as_quantity("net_count"),
            "balance_change": as_money("balance_change"),
            "quantity": as_quantity(F.sum("net_count").over(running_window)),
            "buy_price": as_money(-F.sum("balance_change").over(running_window)),
        }
    )


def out_of_range_positions(trades: DataFrame) -> DataFrame:
    """Return the trading days on which a running total overflows its type. A null quantity yields no position rows."""
    flows = compute_daily_net_flows(trades).filter(
        col("quantity").isNull() | col("buy_price").isNull()
    )
    return flows.select("account", "date", *INSTRUMENT_COLUMNS, "quantity", "buy_price")


def build_state_spans(states: DataFrame, as_of: date) -> DataFrame:
    """Return the date range over which each end-of-day state is valid, including closed and short positions.

    A state is valid until the security is next traded under any FIGI. If several states share a date, all appear
    on that date and only the one with the greatest (figi, ticker, instrument_type) is carried forward.
    """
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy(
        "date", "figi", "ticker", "instrument_type"
    )
    next_date = coalesce(lead("date").over(holding_window), lit(as_of))
    return states.select(
        "account",
        *INSTRUMENT_COLUMNS,
        "quantity",
        "buy_price",
        col("date").alias("first_day"),
        greatest("date", date_sub(next_date, 1)).alias("last_day"),
    )


def filter_open_positions(states: DataFrame) -> DataFrame:
    """Keep rows with a positive quantity, excluding closed and short positions."""
    return states.filter(col("quantity") > 0)


def build_holding_spans(trades: DataFrame, as_of: date) -> DataFrame:
    """Build the spans of all open positions through the day before ``as_of``."""
    return filter_open_positions(
        build_state_spans(
            compute_daily_net_flows(trades.filter(col("date") < as_of)), as_of
        )
    )


def with_average_cost(positions: DataFrame) -> DataFrame:
    """Add ``avg_price``, the net cash invested per unit held."""
    return positions.withColumn("avg_price", ratio("buy_price", "quantity"))


def explode_spans_by_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per calendar day, adding a ``date`` column."""
    return spans.withColumn("date", explode_days("first_day", "last_day"))


def split_spans_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add the ``month`` of each part."""
    parts = spans.withColumn(
        "part",
        explode(sequence(lit(0), calendar_months_between("first_day", "last_day"))),
    )
    parts = parts.withColumn(
        "month", add_months(month_start("first_day"), "part")
    ).drop("part")
    return parts.withColumns(
        {
            "first_day": greatest("first_day", "month"),
            "last_day": least("last_day", last_day("month")),
        }
    )


def build_daily_positions(spans: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per position and day, including weekends and holidays. ``keep`` lists extra columns to retain."""
    return explode_spans_by_day(with_average_cost(spans)).select(
        *POSITION_COLUMNS, *keep
    )


def get_holdings_on_date(spans: DataFrame, day: date) -> DataFrame:
    """Return the ``quantity`` held per account and security on ``day``, summed across FIGIs."""
    active_spans = spans.filter(lit(day).between(col("first_day"), col("last_day")))
    return active_spans.groupBy(*HOLDING_KEY).agg(
        as_quantity(F.sum("quantity")).alias("quantity")
    )


def sum_spans(spans: DataFrame, keys: Sequence[str], **values: Column) -> DataFrame:
    """Sum overlapping spans per key with a sweep line, without exploding them into days.

    Each span adds its values to a running total on its first day and subtracts them after its last. The output
    spans don't overlap, and cover every day from a key's first to its last, with sums of 0 in the gaps.
    """

    def make_event(day: Column, is_start: bool) -> Column:
        changes = [
            (value if is_start else -value).alias(name)
            for name, value in values.items()
        ]
        return struct(day.alias("first_day"), *changes)

    events = array(
        make_event(col("first_day"), True), make_event(date_add("last_day", 1), False)
    )
    deltas = spans.select(*keys, inline(events)).groupBy(*keys, "first_day")
    deltas = deltas.agg(*[F.sum(name).alias(name) for name in values])
    key_window = Window.partitionBy(*keys).orderBy("first_day")
    totals = deltas.select(
        *keys,
        "first_day",
        date_sub(lead("first_day").over(key_window), 1).alias("last_day"),
        *[zero_if_null(F.sum(name).over(key_window)).alias(name) for name in values],
    )
    return totals.filter(col("last_day").isNotNull())


def build_security_spans(spans: DataFrame) -> DataFrame:
    """Build non-overlapping spans of the ``quantity`` held per account and security, summed across FIGIs."""
    totals = sum_spans(spans, HOLDING_KEY, quantity=col("quantity"))
    return filter_open_positions(totals.withColumn("quantity", as_quantity("quantity")))


def build_calendar_spine(trades: DataFrame, as_of: date) -> DataFrame:
    """Build one span per account, from its first trade through the day before ``as_of``."""
    start_dates = trades.groupBy("account").agg(F.min("date").alias("first_day"))
    return start_dates.withColumn("last_day", lit(previous_day(as_of)))


def build_account_calendar(
    trades: DataFrame, spans: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per account and calendar day, with counts of trades and open positions."""
    trade_counts = trades.groupBy("account", col("date").alias("first_day")).agg(
        count("*").alias("trades")
    )
    # Each trading day also emits a zero-trade span, which extends the calendar through the day before as_of.
    trade_spans = array(
        struct(col("first_day").alias("last_day"), col("trades")),
        struct(
            lit(previous_day(as_of)).alias("last_day"),
            lit(0).cast("long").alias("trades"),
        ),
    )
    position_spans = spans.select(
        "account", "first_day", "last_day", lit(1).alias("positions")
    )
    combined = trade_counts.select(
        "account", "first_day", inline(trade_spans)
    ).unionByName(position_spans, allowMissingColumns=True)
    totals = sum_spans(
        combined, ["account"], trades=col("trades"), positions=col("positions")
    )
    return explode_spans_by_day(totals).select("account", "date", "trades", "positions")


def compare_holdings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summarize, per account and security, the days on which two sets of spans have different quantities."""

    def select_quantity_as(spans: DataFrame, name: str) -> DataFrame:
        return spans.select(
            *HOLDING_KEY, "first_day", "last_day", col("quantity").alias(name)
        )

    combined = select_quantity_as(old, "old").unionByName(
        select_quantity_as(new, "new"), allowMissingColumns=True
    )
    totals = sum_spans(combined, HOLDING_KEY, old=col("old"), new=col("new"))
    mismatches = totals.filter(col("old") != col("new")).groupBy(*HOLDING_KEY)
    return mismatches.agg(
        F.min("first_day").alias("first_date"),
        F.max("last_day").alias("last_date"),
        F.sum(datediff("last_day", "first_day") + 1).cast("int").alias("days"),
        as_quantity(max_by("old", "last_day")).alias("old_quantity"),
        as_quantity(max_by("new", "last_day")).alias("new_quantity"),
    )
