"""Account net worth: cash and securities in all currencies, converted to roubles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from tallyfolio.functions.dates import explode_months, month_start
from tallyfolio.functions.numbers import as_quantity, total
from tallyfolio.functions.series import collect_series, last_value, value_as_of
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import (
    explode_spans_by_day,
    split_spans_by_month,
    filter_open_positions,
)
from tallyfolio.operators.quotes import filter_valid_prices
from tallyfolio.operators.valuation import repartition_by_key_and_month
from tallyfolio.settings import HISTORY_START, LEDGER_CURRENCY

_ASSET_KEY = ("account", "isin", "currency")


def compute_daily_net_worth(
    balances: DataFrame,
    trades: DataFrame,
    daily_prices: DataFrame,
    implied_prices: DataFrame,
    fx_rates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Value each account's cash ``balances`` and holdings from ``trades`` in roubles, daily from its first day.

    The last valid price is forward-filled with no staleness limit. ``implied_prices`` are derived from trades and
    are in roubles, so they apply only to rouble holdings. Assets with no price or exchange rate are excluded from
    the totals and counted in ``unvalued``.

    Prices are joined to spans by month, and daily rows are aggregated in the task that generates them.
    """
    daily_changes = trades.groupBy(*_ASSET_KEY, "date").agg(
        total("count").alias("change")
    )
    holdings = daily_changes.withColumn(
        "quantity",
        as_quantity(
            F.sum("change").over(Window.partitionBy(*_ASSET_KEY).orderBy("date"))
        ),
    )
    prices = filter_valid_prices(daily_prices).withColumn("is_implied", lit(False))
    prices = _build_monthly_prices(
        prices.union(
            filter_valid_prices(implied_prices).withColumn("is_implied", lit(True))
        ),
        as_of,
    )
    in_roubles = col("currency") == LEDGER_CURRENCY
    is_cash = col("isin").isNull()
    holdings = split_spans_by_month(
        filter_open_positions(_build_quantity_spans(holdings, as_of))
    )
    holdings = lookup_join(
        holdings, prices, ["isin", "month"], where=in_roubles | ~col("is_implied")
    )
    cash = balances.withColumns(
        {"isin": lit(None).cast("string"), "quantity": col("balance")}
    )
    assets = holdings.unionByName(
        split_spans_by_month(_build_quantity_spans(cash, as_of)),
        allowMissingColumns=True,
    )

    # Exchange rates are small enough to broadcast: one row per currency and day.
    assets = explode_spans_by_day(repartition_by_key_and_month(assets, "account")).join(
        broadcast(fx_rates), ["currency", "date"], "left"
    )
    price = when(is_cash, 1).otherwise(
        coalesce(value_as_of("quoted", "dayofmonth(date) - 1"), "opening")
    )
    rate = when(in_roubles, 1.0).otherwise(col("rate"))
    value = col("value")
    by_account_day = assets.withColumn(
        "value", col("quantity").cast("double") * price * rate
    ).groupBy("account", "date")
    return by_account_day.agg(
        total(when(is_cash, value)).alias("cash"),
        total(when(~is_cash & in_roubles, value)).alias("rouble_securities"),
        total(when(~is_cash & ~in_roubles, value)).alias("foreign_securities"),
        total(value).alias("net_worth"),
        count_if(value.isNull() & ~col("quantity").eqNullSafe(0)).alias("unvalued"),
    )


def _build_quantity_spans(states: DataFrame, as_of: date) -> DataFrame:
    """Return the date range over which each ``quantity`` of an asset is valid."""
    next_date = coalesce(
        lead("date").over(Window.partitionBy(*_ASSET_KEY).orderBy("date")), lit(as_of)
    )
    span_cols = {"first_day": col("date"), "last_day": date_sub(next_date, 1)}
    return states.withColumns(span_cols).select(*_ASSET_KEY, "quantity", *span_cols)


def _build_monthly_prices(prices: DataFrame, as_of: date) -> DataFrame:
    """Return the ``quoted`` price series and ``opening`` price per security for each month since its first price."""
    monthly = (
        prices.withColumn("start", month_start("date"))
        .repartition("isin")
        .groupBy("isin", "is_implied", "start")
    )
    monthly = monthly.agg(
        collect_series("close_price", "dayofmonth(date) - 1").alias("series")
    )
    security_window = Window.partitionBy("isin").orderBy("start")
    is_quoted_month = col("month") == col("start")
    end = date_sub(coalesce(lead("start").over(security_window), lit(as_of)), 1)
    monthly = monthly.withColumns(
        {"before": lag(last_value("series")).over(security_window), "end": end}
    )
    return monthly.withColumn(
        "month", explode_months(greatest("start", lit(HISTORY_START)), "end")
    ).select(
        "isin",
        "month",
        "is_implied",
        when(is_quoted_month, col("series")).alias("quoted"),
        when(is_quoted_month, col("before"))
        .otherwise(last_value("series"))
        .alias("opening"),
    )
