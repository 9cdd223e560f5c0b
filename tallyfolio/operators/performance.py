"""Account performance metrics: cash-flow-adjusted returns, drawdowns, peer comparisons and rates of return.

Windows run over an account's daily or monthly aggregates, so partition size is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    product,
    sequence,
    signum,
    sort_array,
    stddev_samp,
    struct,
    weekday,
    when,
)

from tallyfolio.functions.columns import evaluate_once
from tallyfolio.functions.dates import previous_day, is_month_end, month_start
from tallyfolio.functions.numbers import (
    as_money,
    sum_money,
    zero_if_null,
    percent,
    ratio,
)
from tallyfolio.functions.statistics import slope
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.operators.trades import before, is_buy, is_sell, is_trade
from tallyfolio.operators.valuation import get_daily_group_keys
from tallyfolio.settings import INCOME_TYPES, TAX_TYPES
from tallyfolio.storage.scratch import materialize

# Absolute tolerance for comparing growth indices and drawdowns.
INDEX_TOLERANCE = 1e-9

# Search interval (as annual growth factors) and iteration count for the IRR bisection.
GROWTH_BOUNDS = (0.01, 10.0)
BISECTION_STEPS = 52


def daily_account_returns(moves: DataFrame) -> DataFrame:
    """Compute each account's daily return, as a fraction, from the output of ``compute_overnight_moves``."""
    daily = moves.groupBy(get_daily_group_keys(moves)).agg(
        count("*").alias("securities"),
        F.sum("opening_value").cast("double").alias("opening_value"),
        F.sum("gain").cast("double").alias("gain"),
    )
    return daily.drop("month").withColumn(
        "daily_return", ratio("gain", "opening_value")
    )


def compute_time_weighted_return(returns: DataFrame) -> DataFrame:
    """Compound daily returns into monthly growth factors and cumulative growth since account inception."""
    monthly = returns.groupBy("account", month_start("date").alias("month")).agg(
        count("*").cast("int").alias("days"),
        product(1 + col("daily_return")).alias("growth"),
    )
    running_window = Window.partitionBy("account").orderBy("month")
    return monthly.withColumn(
        "cumulative_growth", product("growth").over(running_window)
    )


def max_drawdown(returns: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each account's growth index, with its peak, trough and recovery dates.

    The index is 1 on the day before the account's first return, so that day can be the peak.
    """
    running_window = Window.partitionBy("account").orderBy("date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = col("date")
    index = col("index")
    drawdown = col("fall")
    worst_drawdown = col("deepest")
    is_trough = drawdown >= worst_drawdown - INDEX_TOLERANCE
    daily = (
        returns.withColumn(
            "index", product(1 + col("daily_return")).over(running_window)
        )
        .withColumn("peak", greatest(F.max(index).over(running_window), lit(1.0)))
        .withColumn("fall", 1 - index / col("peak"))
        .withColumn("deepest", F.max(drawdown).over(full_window))
        .withColumns(
            {
                "trough_date": F.min(when(is_trough, day)).over(full_window),
                "lost_level": F.min(when(is_trough, col("peak"))).over(full_window)
                - INDEX_TOLERANCE,
            }
        )
    )
    at_peak = index >= col("lost_level")
    trough_date = col("trough_date")
    accounts = daily.groupBy("account", "deepest", "trough_date", "lost_level").agg(
        date_sub(F.min(day), 1).alias("start_date"),
        F.min(when(at_peak & (day <= trough_date), day)).alias("peak_date"),
        F.min(when(at_peak & (day > trough_date), day)).alias("recovery_date"),
    )
    has_drawdown = worst_drawdown > INDEX_TOLERANCE
    peak_date = when(col("lost_level") <= 1, col("start_date")).otherwise(
        col("peak_date")
    )
    return accounts.select(
        "account",
        when(has_drawdown, worst_drawdown).otherwise(0.0).alias("max_drawdown"),
        when(has_drawdown, peak_date).alias("peak_date"),
        when(has_drawdown, trough_date).alias("trough_date"),
        when(has_drawdown, col("recovery_date")).alias("recovery_date"),
    )


def compute_benchmark_beta(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress each account's weekday returns on the value-weighted returns of all accounts."""
    weekday_returns = materialize(
        returns.filter(weekday("date") < 5), "weekday-returns"
    )
    benchmark = weekday_returns.groupBy("date").agg(
        ratio(F.sum("gain"), F.sum("opening_value")).alias("benchmark")
    )
    beta = slope("daily_return", "benchmark", tolerance=1e-12)
    # The benchmark is small enough to broadcast: one row per day.
    by_account = weekday_returns.join(broadcast(benchmark), "date").groupBy("account")
    return by_account.agg(
        count("*").cast("int").alias("days"),
        beta.alias("beta"),
        (avg("daily_return") - beta * avg("benchmark")).alias("alpha"),
        stddev_samp(col("daily_return") - col("benchmark")).alias("tracking_error"),
    ).filter(col("days") >= min_days)


def compute_monthly_gain_attribution(moves: DataFrame) -> DataFrame:
    """Sum ``compute_overnight_moves`` gains per account, month and asset type, and find the top contributor."""
    labeled_moves = moves.withColumns(
        {
            "month": month_start("date"),
            "asset_type": coalesce("asset_type", lit("unknown")),
        }
    )
    security_gains = labeled_moves.groupBy(
        "account", "month", "asset_type", "isin"
    ).agg(F.sum("gain").alias("gain"))
    return security_gains.groupBy("account", "month", "asset_type").agg(
        sum_money("gain").alias("gain"),
        count("*").alias("securities"),
        F.min(struct(-col("gain"), "isin"))["isin"].alias("best_isin"),
    )


def monthly_return_ranks(curve: DataFrame) -> DataFrame:
    """Rank the accounts with cash invested by their return at each month end. Ties share a rank.

    A window partitioned by date would put all accounts in one partition. Instead, accounts are counted per distinct
    return, and the running total of those counts is computed in blocks.
    """
    month_ends = curve.filter(is_month_end("date") & (col("invested") > 0))
    month_ends = month_ends.select(
        "account", "date", "profit", F.round("profit", 9).alias("level")
    )
    month_ends = materialize(month_ends, "month-ends")
    return_counts = month_ends.groupBy("date", "level").agg(count("*").alias("tied"))
    return_counts = (
        OrderedScan.of(return_counts, ["date"], ["level"])
        .running_totals(at_or_below=col("tied"))
        .rows
    )
    # Peer counts are small enough to broadcast: one row per month.
    peer_counts = broadcast(month_ends.groupBy("date").agg(count("*").alias("peers")))
    ranked = lookup_join(month_ends, return_counts, ["date", "level"], "inner").join(
        peer_counts, "date"
    )
    return ranked.select(
        "account",
        "date",
        "profit",
        (col("peers") - col("at_or_below") + 1).alias("rank"),
        "peers",
        percent("at_or_below", "peers").alias("percentile"),
    )


def compute_portfolio_turnover(trades: DataFrame, curve: DataFrame) -> DataFrame:
    """Compute turnover and commission drag for each account and month with holdings.

    ``turnover`` uses the lesser of purchases and sales, so only buying or only selling gives zero. Both ratios are
    relative to the average portfolio value on days with holdings, with unpriced positions valued at cost.
    """
    month = month_start("date").alias("month")
    average_value = ratio(F.sum(col("invested") + col("profit_money")), count("*"))
    monthly_values = curve.groupBy("account", month).agg(
        average_value.alias("average_value")
    )
    monthly_trades = trades.filter(col("isin").isNotNull()).groupBy("account", month)
    monthly_trades = monthly_trades.agg(
        sum_money(F.abs("total_price"), where=is_buy()).alias("bought"),
        sum_money(F.abs("total_price"), where=is_sell()).alias("sold"),
        sum_money(-col("commission")).alias("commissions"),
    )
    monthly = monthly_values.join(monthly_trades, ["account", "month"], "left").fillna(
        0, subset=["bought", "sold", "commissions"]
    )
    return monthly.withColumns(
        {
            "turnover": ratio(least("bought", "sold"), "average_value"),
            "commission_drag": ratio("commissions", "average_value"),
        }
    )


def compute_total_return_with_income(
    ledger: DataFrame, final_valuation: DataFrame, as_of: date
) -> DataFrame:
    """Compute total profit per account and security: net cash flow plus the market value of the remaining position."""
    operation_type = col("operation_type")
    operations = before(ledger, as_of).filter(col("isin").isNotNull())
    cash_flows = operations.groupBy(*HOLDING_KEY).agg(
        sum_money("total_price", where=is_trade()).alias("trade_cash"),
        sum_money("total_price", where=operation_type.isin(*INCOME_TYPES)).alias(
            "income"
        ),
        sum_money("total_price", where=operation_type.isin(*TAX_TYPES)).alias("taxes"),
        sum_money("commission").alias("commissions"),
    )
    holdings = final_valuation.groupBy(*HOLDING_KEY).agg(
        F.sum(col("buy_price") + col("profit_money")).alias("market_value"),
        count("*").alias("positions"),
    )
    market_value = as_money(
        when(col("positions").isNull(), 0).otherwise(col("market_value"))
    )
    joined = (
        cash_flows.join(holdings, list(HOLDING_KEY), "left")
        .withColumn("market_value", market_value)
        .drop("positions")
    )
    net_cash_flow = (
        col("trade_cash") + col("income") + col("taxes") + col("commissions")
    )
    return joined.withColumn(
        "total_profit", as_money(net_cash_flow + col("market_value"))
    )


def compute_money_weighted_return(
    flows: DataFrame, final_valuation: DataFrame, as_of: date
) -> DataFrame:
    """Compute each account's internal rate of return (IRR) as an annual growth factor.

    The last day's holdings count as a final inflow, with unpriced ones valued at cost. Flows are netted per day, so
    each account's array is bounded by the date range, and the root is found by bisection in a single expression.
    The result is null if ``GROWTH_BOUNDS`` don't bracket a root.
    """
    position_value = col("buy_price") + zero_if_null("profit_money")
    trade_flows = flows.select("account", "date", col("balance_change").alias("amount"))
    terminal_flows = final_valuation.select(
        "account",
        "date",
        position_value.alias("amount"),
        position_value.alias("final_value"),
    )
    daily_flows = trade_flows.unionByName(
        terminal_flows, allowMissingColumns=True
    ).groupBy("account", "date")
    daily_flows = daily_flows.agg(
        F.sum("amount").cast("double").alias("amount"),
        F.sum("final_value").alias("final_value"),
    )
    years = datediff(lit(previous_day(as_of)), "date") / 365
    accounts = repartition_for_fanout(daily_flows, "account").groupBy("account")
    accounts = accounts.agg(
        sum_money("final_value").alias("final_value"),
        sort_array(collect_list(struct(years.alias("years"), "amount"))).alias("flows"),
    )
    return accounts.select(
        "account",
        "final_value",
        _solve_irr_growth_factor(col("flows")).alias("annual_growth"),
    )


def _solve_irr_growth_factor(flows: Column) -> Column:
    def future_value(growth: Column) -> Column:
        return aggregate(
            flows,
            lit(0.0),
            lambda acc, flow: acc + flow["amount"] * F.pow(growth, flow["years"]),
        )

    def make_bracket(low: Column, high: Column, low_sign: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"), low_sign.alias("low_sign"))

    def midpoint(bracket: Column) -> Column:
        return (bracket["low"] + bracket["high"]) / 2

    def bisect(bracket: Column, _step: Column) -> Column:
        def select_half(signed_value: Column) -> Column:
            low = when(signed_value >= 0, midpoint(bracket)).otherwise(bracket["low"])
            return make_bracket(
                low,
                when(signed_value <= 0, midpoint(bracket)).otherwise(bracket["high"]),
                bracket["low_sign"],
            )

        return evaluate_once(
            future_value(midpoint(bracket)) * bracket["low_sign"], select_half
        )

    lower, upper = (lit(bound) for bound in GROWTH_BOUNDS)
    fv_lower = future_value(lower)
    fv_upper = future_value(upper)
    is_bracketed = (fv_lower * fv_upper < 0) & (
        least(F.abs(fv_lower), F.abs(fv_upper)) > 1e-6
    )
    steps = sequence(lit(1), lit(BISECTION_STEPS))
    return when(
        is_bracketed,
        aggregate(
            steps, make_bracket(lower, upper, signum(fv_lower)), bisect, midpoint
        ),
    )
