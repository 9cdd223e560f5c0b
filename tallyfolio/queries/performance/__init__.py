"""Queries for account performance and attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import attribution, performance
from tallyfolio.operators.positions import net_daily_trades
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF


def daily_account_returns(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's daily price return, excluding the effect of purchases and sales."""
    return Book.load(spark, data_dir, as_of).daily_returns


def time_weighted_return(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compound each account's daily returns into monthly and cumulative growth."""
    return performance.compute_time_weighted_return(
        daily_account_returns(spark, data_dir, as_of=as_of)
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's maximum drawdown and its recovery date."""
    return performance.max_drawdown(daily_account_returns(spark, data_dir, as_of=as_of))


def benchmark_beta(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's beta against the combined portfolio of all accounts."""
    return performance.compute_benchmark_beta(
        daily_account_returns(spark, data_dir, as_of=as_of)
    )


def monthly_gain_attribution(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down each account's monthly price gain by asset type."""
    return performance.compute_monthly_gain_attribution(
        Book.load(spark, data_dir, as_of).moves
    )


def monthly_return_ranks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's return rank and percentile among all accounts at each month end."""
    return performance.monthly_return_ranks(
        Book.load(spark, data_dir, as_of).month_end_curve
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's annualized internal rate of return from its trades and final value."""
    book = Book.load(spark, data_dir, as_of)
    return performance.compute_money_weighted_return(
        net_daily_trades(book.trades), book.final_valuation, as_of
    )


def portfolio_turnover(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's monthly turnover, and its commissions as a share of portfolio value."""
    book = Book.load(spark, data_dir, as_of)
    return performance.compute_portfolio_turnover(book.trades, book.return_curve)


def profit_bridge(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Attribute each account's monthly change in return curve profit to price moves, trading and closed positions."""
    book = Book.load(spark, data_dir, as_of)
    return attribution.compute_profit_bridge(
        book.month_end_valuation, book.moves, as_of
    )


def gain_sources(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each account's monthly gain into market, asset allocation and security selection effects."""
    return attribution.gain_sources(Book.load(spark, data_dir, as_of).moves_by_account)


def trade_timing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, horizon_days: int = 30
) -> DataFrame:
    """Evaluate each account's trade timing from the price changes following its buys and sells."""
    book = Book.load(spark, data_dir, as_of)
    return attribution.compute_trade_timing(
        book.trades, book.quotes, as_of, horizon_days
    )
