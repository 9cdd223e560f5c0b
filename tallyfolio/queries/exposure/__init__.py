"""Queries for exposure, risk and portfolio overlap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import exposure, overlap, risk
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF
from tallyfolio.sources.broker import parse_broker_accounts
from tallyfolio.sources.tables import Tables


def owner_holdings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate each owner's current holdings and profit across all their accounts."""
    accounts = parse_broker_accounts(Tables(spark, data_dir)["account_payloads"])
    return exposure.aggregate_owner_holdings(
        Book.load(spark, data_dir, as_of).final_valuation, accounts
    )


def security_exposure_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate holdings across all accounts by security and day."""
    book = Book.load(spark, data_dir, as_of)
    return exposure.security_exposure_daily(book.spans, book.quotes)


def exposure_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Roll up current holdings by asset type, geography and fund currency, with subtotals."""
    return exposure.compute_exposure_rollup(
        Book.load(spark, data_dir, as_of).final_valuation
    )


def top_holders(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten largest holders of each security and their shares of the total units held."""
    return exposure.get_top_holders(Book.load(spark, data_dir, as_of).holdings)


def portfolio_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Measure each account's portfolio concentration across securities."""
    return exposure.compute_portfolio_concentration(
        Book.load(spark, data_dir, as_of).final_valuation
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute one-day value at risk for each account's current holdings from the past year's price changes."""
    book = Book.load(spark, data_dir, as_of)
    return risk.compute_value_at_risk(book.final_valuation, book.quotes, as_of)


def risk_parity_allocation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the weights at which each of an account's asset types contributes equal risk."""
    return risk.risk_parity_allocation(
        Book.load(spark, data_dir, as_of).type_returns_by_month, as_of
    )


def co_held_securities(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of securities held together by multiple accounts, with the correlation of their price changes."""
    book = Book.load(spark, data_dir, as_of)
    return overlap.find_co_held_securities(book.holdings, book.quotes)


def similar_portfolios(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of accounts that hold nearly the same securities, such as those following the same strategy."""
    return overlap.find_similar_portfolios(Book.load(spark, data_dir, as_of).holdings)
