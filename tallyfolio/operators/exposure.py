"""Exposure and concentration metrics across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    min_by,
    row_number,
    when,
)

from tallyfolio.functions.numbers import as_quantity, sum_money, percent, ratio, total
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.valuation import (
    repartition_by_key_and_month,
    price_spans,
    value_days,
)
from tallyfolio.storage.scratch import materialize

ROLLUP_LEVELS = ("asset_type", "geography", "currency")


def market_values(day_valuation: DataFrame) -> DataFrame:
    """Compute one day's unrounded market ``value`` per account and security, for securities with a positive price."""
    priced = day_valuation.filter(col("close_price") > 0)
    return priced.groupBy(*HOLDING_KEY).agg(
        F.sum(col("quantity") * col("close_price")).alias("value")
    )


def aggregate_owner_holdings(
    day_valuation: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate one day's holdings by owner and security, across all ``accounts`` the broker lists for the owner."""
    owner_positions = lookup_join(
        day_valuation,
        accounts.select("owner", "account").distinct(),
        ["account"],
        "inner",
    )
    holdings = owner_positions.groupBy("owner", "isin").agg(
        count_distinct("account").alias("accounts"),
        as_quantity(F.sum("quantity")).alias("quantity"),
        sum_money("buy_price").alias("invested"),
        sum_money("profit_money").alias("profit_money"),
    )
    return holdings.withColumn("profit", percent("profit_money", "invested"))


def security_exposure_daily(spans: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Aggregate all accounts' holdings by security and day, including the number of holders in profit.

    An account can have multiple positions in a security only on a day it traded that security. Only those rows
    are pre-aggregated by account; every other row is a single holder and is added directly to the security's totals.
    """
    priced = price_spans(
        spans.withColumn("traded_on", col("first_day")), daily_prices, ["close_price"]
    )
    valuation = value_days(
        repartition_by_key_and_month(priced, "isin"),
        ["close_price"],
        keep=["traded_on"],
    )
    trading_account = when(col("date") == col("traded_on"), col("account"))
    is_profitable = col("profit_money") > 0
    partial_totals = valuation.groupBy(
        "isin", "date", trading_account.alias("trader")
    ).agg(
        count("*").alias("positions"),
        count_if(is_profitable).alias("gaining"),
        F.sum("quantity").alias("quantity"),
        F.sum("buy_price").alias("invested"),
        F.sum("profit_money").alias("profit_money"),
        count_if(col("close_price").isNull()).alias("unpriced"),
    )
    is_single_account = col("trader").isNotNull()
    return partial_totals.groupBy("isin", "date").agg(
        F.sum(when(is_single_account, 1).otherwise(col("positions"))).alias("holders"),
        *[
            sum_money(name).alias(name)
            for name in ("quantity", "invested", "profit_money")
        ],
        F.sum("unpriced").alias("unpriced"),
        total(
            when(is_single_account, is_profitable.cast("long")).otherwise(
                col("gaining")
            )
        ).alias("holders_in_profit"),
    )


def compute_exposure_rollup(day_valuation: DataFrame) -> DataFrame:
    """Roll up one day's holdings by asset type, geography and fund currency, with subtotals and a grand total."""
    labelled = day_valuation.fillna("unknown", subset=ROLLUP_LEVELS)
    rollup = labelled.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("level"),
        count_distinct("account").alias("accounts"),
        count_distinct("isin").alias("securities"),
        sum_money("buy_price").alias("invested"),
        sum_money("profit_money").alias("profit_money"),
    )
    rollup = materialize(rollup.fillna("all", subset=ROLLUP_LEVELS), "rollup")
    grand_total = rollup.filter(col("level") == 0).select("invested").scalar()
    return rollup.select(
        "level",
        *ROLLUP_LEVELS,
        "accounts",
        "securities",
        "invested",
        "profit_money",
        percent("invested", grand_total).alias("percent"),
    )


def get_top_holders(holdings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` largest holders of each security, with their share of all units held.

    Spark applies the limit in each task before the shuffle, so a widely held security does not cause skew.
    """
    holdings = materialize(holdings, "holdings")
    rank_window = Window.partitionBy("isin").orderBy(desc("quantity"), "account")
    top_holders = holdings.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= limit)
    totals = holdings.groupBy("isin").agg(F.sum("quantity").alias("all_units"))
    return top_holders.join(totals, "isin").select(
        "isin",
        "position",
        "account",
        "quantity",
        ratio("quantity", "all_units").alias("share"),
    )


def compute_portfolio_concentration(day_valuation: DataFrame) -> DataFrame:
    """Compute the share of each account's market value held in its largest and its five largest securities.

    ``effective_securities`` is the inverse Herfindahl index: the number of equally weighted holdings that would
    give the same concentration.
    """
    holding_values = materialize(market_values(day_valuation), "market-values")
    value = col("value")
    totals = holding_values.groupBy("account").agg(
        count("*").alias("securities"),
        F.sum(value).cast("double").alias("market_value"),
        F.sum(F.pow(value, 2)).alias("squares"),
    )
    rank_window = Window.partitionBy("account").orderBy(value.desc(), "isin")
    top_holdings = holding_values.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= 5)
    top_holdings = top_holdings.groupBy("account").agg(
        min_by("isin", "place").alias("top_isin"),
        F.max(value).alias("top"),
        F.sum(value).alias("top_five"),
    )
    return totals.join(top_holdings, "account").select(
        "account",
        "securities",
        "market_value",
        ratio(F.pow("market_value", 2), "squares").alias("effective_securities"),
        "top_isin",
        ratio("top", "market_value").alias("top_weight"),
        ratio("top_five", "market_value").alias("top_five_weight"),
    )
