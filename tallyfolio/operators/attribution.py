"""Performance attribution: splitting an account's profit into market, allocation, selection and trading effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    inline,
    last,
    last_day,
    lit,
    struct,
    unix_date,
    when,
)

from tallyfolio.functions.dates import month_start
from tallyfolio.functions.numbers import sum_money, ratio
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.quotes import filter_valid_prices
from tallyfolio.operators.valuation import get_daily_group_keys
from tallyfolio.storage.scratch import materialize


def compute_profit_bridge(
    month_ends: DataFrame, overnight_moves: DataFrame, as_of: date
) -> DataFrame:
    """Break down each full month's profit change on an account's return curve into parts that reconcile exactly.

    ``price_gain`` is the sum of the gains in ``overnight_moves``. ``closed`` is the profit removed from the curve
    for securities no longer held at month end, which is why the curve can fall after a profitable sale.
    ``trading`` is the residual: trades priced away from the close, first quotes, and the profit restored when a
    position is reopened. ``month_ends`` is the valuation on the last day of each month.
    """
    # Each month-end valuation is both that month's closing balance and the next month's opening balance.
    month_boundaries = array(
        struct(month_start("date").alias("month"), lit(True).alias("closes")),
        struct(date_add("date", 1).alias("month"), lit(False).alias("closes")),
    )
    balances = month_ends.select(*HOLDING_KEY, "profit_money", inline(month_boundaries))
    gains = overnight_moves.select(
        *HOLDING_KEY, month_start("date").alias("month"), "gain"
    )
    entries = balances.unionByName(gains, allowMissingColumns=True).filter(
        last_day("month") < as_of
    )
    holdings = entries.groupBy(*HOLDING_KEY, "month").agg(
        sum_money("profit_money", where=~col("closes")).alias("opening"),
        sum_money("gain").alias("gain"),
        sum_money("profit_money", where=col("closes")).alias("closing"),
        (count_if("closes") > 0).alias("is_held"),
    )
    residual = col("closing") - col("opening") - col("gain")
    return holdings.groupBy("account", "month").agg(
        sum_money("opening").alias("opening_profit"),
        sum_money("gain").alias("price_gain"),
        sum_money(residual, where=col("is_held")).alias("trading"),
        sum_money(residual, where=~col("is_held")).alias("closed"),
        sum_money("closing").alias("closing_profit"),
    )


def gain_sources(overnight_moves: DataFrame) -> DataFrame:
    """Attribute each account's monthly gain from ``overnight_moves``, using all accounts combined as the benchmark.

    ``market`` is the gain at the benchmark return, ``allocation`` is the excess gain from the account's mix of
    asset types, and ``selection`` is the excess gain from its choice of securities within each type (Brinson and
    Fachler, "Measuring non-US equity portfolio performance", 1985). Null asset types are grouped as ``unknown``.
    """
    type_gains = overnight_moves.fillna({"asset_type": "unknown"}).groupBy(
        *get_daily_group_keys(overnight_moves), "asset_type"
    )
    sum_exprs = [
        F.sum(name).cast("double").alias(name) for name in ("opening_value", "gain")
    ]
    type_gains = materialize(type_gains.agg(*sum_exprs).drop("month"), "type-gains")
    day_window = Window.partitionBy("date")
    benchmarks = type_gains.groupBy("date", "asset_type").agg(*sum_exprs)
    benchmarks = benchmarks.select(
        "date",
        "asset_type",
        ratio("gain", "opening_value").alias("type_return"),
        ratio(
            F.sum("gain").over(day_window), F.sum("opening_value").over(day_window)
        ).alias("market_return"),
    )
    # Materialize so that Spark knows the size and can broadcast the benchmarks without shuffling the account rows.
    benchmarks = materialize(benchmarks, "benchmarks")
    opening_value = col("opening_value")
    type_return = col("type_return")
    market_return = col("market_return")
    account_months = lookup_join(
        type_gains, benchmarks, ["date", "asset_type"]
    ).groupBy("account", month_start("date").alias("month"))
    return account_months.agg(
        F.sum("gain").alias("gain"),
        F.sum(opening_value * market_return).alias("market"),
        F.sum(opening_value * (type_return - market_return)).alias("allocation"),
        F.sum(col("gain") - opening_value * type_return).alias("selection"),
    )


def compute_trade_timing(
    trades: DataFrame, daily_prices: DataFrame, as_of: date, horizon_days: int = 30
) -> DataFrame:
    """Compute the cash-weighted forward return over ``horizon_days`` for each account's buys and for its sells.

    Good timing shows as a higher ``later_return`` after buys than after sells. The return runs from the close on
    the trade date to the last close within the horizon. Trades that lack either price, or whose horizon hasn't
    ended before ``as_of``, count in ``trades`` but not in ``measured``.
    """
    horizon_window = (
        Window.partitionBy("isin")
        .orderBy(unix_date("date"))
        .rangeBetween(1, horizon_days)
    )
    forward_return = ratio(last("close_price").over(horizon_window), "close_price") - 1
    forward_returns = filter_valid_prices(daily_prices).select(
        "isin", "date", forward_return.alias("move")
    )
    trades_with_returns = lookup_join(
        trades,
        forward_returns.filter(date_add("date", horizon_days) < as_of),
        ["isin", "date"],
    )
    weight = when(col("move").isNotNull(), F.abs("total_price"))
    return trades_with_returns.groupBy("account", "operation_type").agg(
        count("*").alias("trades"),
        count(weight).alias("measured"),
        ratio(F.sum(weight * col("move")), F.sum(weight)).alias("later_return"),
    )
