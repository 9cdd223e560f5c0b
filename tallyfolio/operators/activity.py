"""Activity metrics over time: cohort retention, feed latency, order sessions and OHLC candles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    first,
    floor,
    greatest,
    hour,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    minute,
    struct,
    unix_date,
    when,
)

from tallyfolio.functions.dates import (
    previous_day,
    to_calendar_date,
    explode_months,
    is_month_end,
    month_start,
)
from tallyfolio.functions.numbers import sum_money, percent, ratio
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import (
    OPERATION_KEY,
    STATE_COLUMNS,
    parse_feed,
    normalize_feed_fields,
)
from tallyfolio.operators.positions import split_spans_by_month
from tallyfolio.operators.trades import is_trade, filter_trades

# Maximum inactivity gap between consecutive order messages in a session.
SESSION_GAP_MINUTES = 30


def session_gap_interval() -> Column:
    """Return ``SESSION_GAP_MINUTES`` as an interval."""
    return make_dt_interval(mins=lit(SESSION_GAP_MINUTES))


def compute_cohort_retention(
    trades: DataFrame, spans: DataFrame, as_of: date
) -> DataFrame:
    """Count the accounts trading in, and holding at the end of, each month, by cohort (month of first trade)."""
    trade_months = trades.select(
        "account", month_start("date").alias("month"), lit(True).alias("is_trade")
    )
    holding_months = (
        split_spans_by_month(spans)
        .filter(is_month_end("last_day"))
        .select("account", "month", lit(False).alias("is_trade"))
    )
    account_months = trade_months.unionByName(holding_months).groupBy(
        "account", "month"
    )
    account_months = account_months.agg(
        bool_or("is_trade").alias("trades"), bool_or(~col("is_trade")).alias("holds")
    )
    account_months = account_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("account"))
    )
    active_months = account_months.groupBy(
        "cohort", col("month").alias("active_month")
    ).agg(count_if("trades").alias("trading"), count_if("holds").alias("holding"))
    # Every member trades in the first month, which gives the cohort size. Idle months are gap-filled with zeros.
    cohort_window = Window.partitionBy("cohort").orderBy("active_month")
    idle_until = coalesce(
        date_sub(lead("active_month").over(cohort_window), 1), lit(previous_day(as_of))
    )
    active_months = active_months.withColumns(
        {"cohort_size": first("trading").over(cohort_window), "idle_until": idle_until}
    )
    is_active = col("month") == col("active_month")
    return active_months.withColumn(
        "month", explode_months("active_month", "idle_until")
    ).select(
        "cohort",
        "month",
        "cohort_size",
        *[
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("trading", "holding")
        ],
    )


def compute_feed_latency(feed: DataFrame) -> DataFrame:
    """Count each month's operations by the number of calendar days until their last state change.

    ``percent_final`` is the cumulative percentage that reached their final state within that many days, which shows
    how long a day's figures remain subject to restatement; later unchanged duplicates don't extend the delay.
    ``redelivered`` counts operations delivered more than once, and ``changed`` those whose state changed.
    """
    states = parse_feed(feed).select(
        *OPERATION_KEY, "received_at", struct(*STATE_COLUMNS).alias("state")
    )
    arrival_window = Window.partitionBy(*OPERATION_KEY).orderBy("received_at")
    received_at = col("received_at")
    states = states.distinct().withColumn(
        "is_news", ~col("state").eqNullSafe(lag("state").over(arrival_window))
    )
    operations = states.groupBy(*OPERATION_KEY).agg(
        max_by("state.dt", received_at).alias("dt"),
        F.max(when(col("is_news"), received_at)).alias("final_since"),
        count("*").alias("deliveries"),
        count_if("is_news").alias("states"),
    )
    # Event time is local and arrival time is UTC, so the delay can appear negative. Clamp it to 0.
    delay = greatest(
        datediff(to_calendar_date("final_since"), to_calendar_date("dt")), lit(0)
    )
    delays = operations.dropna(subset=["dt"]).groupBy(
        month_start(to_calendar_date("dt")).alias("month"), delay.alias("delay_days")
    )
    delays = delays.agg(
        count("*").alias("operations"),
        count_if(col("deliveries") > 1).alias("redelivered"),
        count_if(col("states") > 1).alias("changed"),
    )
    month_window = Window.partitionBy("month")
    operation_count = F.sum("operations")
    return delays.withColumn(
        "percent_final",
        percent(
            operation_count.over(month_window.orderBy("delay_days")),
            operation_count.over(month_window),
        ),
    )


def filter_order_messages(feed: DataFrame) -> DataFrame:
    """Return the feed's buy and sell messages, regardless of status."""
    return (
        normalize_feed_fields(feed)
        .filter(is_trade())
        .select("account", "id", "figi", "received_at")
    )


def trading_sessions(messages: DataFrame) -> DataFrame:
    """Sessionize each account's order messages, starting a new session when the inactivity gap is exceeded.

    Messages are bucketed into time slots as long as the gap, so a slot never spans two sessions. The window that
    detects gaps therefore runs over an account's non-empty slots, whose number is bounded by the time range rather
    than by message volume. Duplicate messages are counted once.
    """
    epoch_day = unix_date(to_calendar_date("received_at")).cast("long")
    epoch_minute = (epoch_day * 24 + hour("received_at")) * 60 + minute("received_at")
    messages = messages.withColumn("slot", floor(epoch_minute / SESSION_GAP_MINUTES))
    slots = messages.groupBy("account", "slot").agg(
        F.min("received_at").alias("earliest"), F.max("received_at").alias("latest")
    )
    slot_window = Window.partitionBy("account").orderBy("slot")
    is_same_session = (
        col("earliest") <= lag("latest").over(slot_window) + session_gap_interval()
    )
    slots = slots.withColumn(
        "opens", when(is_same_session, None).otherwise(col("earliest"))
    )
    slots = slots.select(
        "account", "slot", F.max("opens").over(slot_window).alias("session_start")
    )
    sessions = lookup_join(messages, slots, ["account", "slot"], "inner").groupBy(
        "account", "session_start"
    )
    return sessions.agg(
        F.max("received_at").alias("session_end"),
        count_distinct("id", "received_at").alias("deliveries"),
        count_distinct("id").alias("orders"),
        count_distinct("figi").alias("figis"),
    )


def filter_market_trades(ledger: DataFrame) -> DataFrame:
    """Return the ledger's trades, as booked, that have an ISIN and a positive quantity and price."""
    return filter_trades(ledger).filter(
        col("isin").isNotNull() & (col("count") > 0) & (col("unit_price") > 0)
    )


def trade_candles(trades: DataFrame) -> DataFrame:
    """Aggregate the output of ``filter_market_trades`` into daily OHLC prices, volume and VWAP per security."""
    sort_key = struct("dt", "account", "id")
    return trades.groupBy("isin", "date").agg(
        min_by("unit_price", sort_key).alias("open_price"),
        F.max("unit_price").alias("high_price"),
        F.min("unit_price").alias("low_price"),
        max_by("unit_price", sort_key).alias("close_price"),
        count("*").alias("trades"),
        sum_money("count").alias("volume"),
        ratio(F.sum(col("count") * col("unit_price")), F.sum("count")).alias("vwap"),
    )
