"""Queries on the stored price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import quotes
from tallyfolio.plans.book import Book
from tallyfolio.plans.refresh import load_collected_quotes, resolve_securities
from tallyfolio.settings import AS_OF
from tallyfolio.sources.tables import Tables


def daily_quotes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest quote per security and day before ``as_of``."""
    return quotes.daily_quotes(Tables(spark, data_dir)["quotes"], as_of)


def trade_implied_quotes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Derive daily prices for bonds and other unquoted securities from trades across all accounts."""
    book = Book.load(spark, data_dir, as_of)
    return quotes.derive_trade_implied_quotes(book.trades, book.quotes)


def quote_gaps(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Find gaps of more than five days without a valid price, during which valuations go stale."""
    return quotes.find_quote_gaps(daily_quotes(spark, data_dir, as_of=as_of), as_of)


def quote_spikes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find daily prices that are more than twice or less than half the median of the surrounding prices."""
    return quotes.find_quote_spikes(daily_quotes(spark, data_dir, as_of=as_of))


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute annualized volatility per security and day over a rolling window of 20 returns."""
    return quotes.compute_rolling_volatility(daily_quotes(spark, data_dir, as_of=as_of))


def attribute_history(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return validity periods for each security's asset type, geography and currency, which reports group by."""
    return quotes.build_attribute_history(daily_quotes(spark, data_dir, as_of=as_of))


def quote_revisions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the daily prices that a refresh from the collected charts would insert, delete or update."""
    tables = Tables(spark, data_dir)
    chart_quotes = quotes.daily_quotes(
        load_collected_quotes(tables, resolve_securities(tables)), as_of
    )
    return quotes.find_quote_revisions(
        daily_quotes(spark, data_dir, as_of=as_of), chart_quotes
    )
