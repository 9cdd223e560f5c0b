"""Queries for realized profit, cost basis, income, cash and foreign currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import cash, income, lots, net_worth, performance
from tallyfolio.operators.ledger import build_ledger, current_operations
from tallyfolio.operators.quotes import daily_quotes, derive_trade_implied_quotes
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF, CURRENCIES, CURRENCY_TICKERS
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import overwrite_partitions
from tallyfolio.storage.scratch import materialize_concurrently, create_scratch_folder


def realized_profit_fifo(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the realized profit of each sale using FIFO lot matching."""
    return lots.realized_profit_fifo(Book.load(spark, data_dir, as_of).trades)


def yearly_tax_base(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute realized profit per account and year, and the taxable amount after loss carryforward."""
    return lots.compute_yearly_tax_base(
        realized_profit_fifo(spark, data_dir, as_of=as_of)
    )


def open_lots_fifo(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return open FIFO lots with their holding period and unrealized profit, for tax planning."""
    book = Book.load(spark, data_dir, as_of)
    return lots.open_lots_fifo(book.trades, book.quotes, as_of)


def moving_average_cost(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the moving average cost of the units held after each trade."""
    return lots.moving_average_cost(Book.load(spark, data_dir, as_of).trades)


def total_return_with_income(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute total profit per account and security, including closed positions, income, taxes and commissions."""
    book = Book.load(spark, data_dir, as_of)
    return performance.compute_total_return_with_income(
        book.ledger, book.final_valuation, as_of
    )


def currency_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Derive daily USD/RUB and EUR/RUB rates from the currency trades of all accounts."""
    return cash.compute_fx_rates(Book.load(spark, data_dir, as_of).ledger, as_of)


def foreign_holdings_in_roubles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cost and value in roubles of holdings denominated in USD and EUR."""
    tables = Tables(spark, data_dir)
    operations, book = _load_operations_and_book(tables, as_of)
    currencies = CURRENCY_TICKERS.values()
    trades = cash.prepare_security_trades(
        operations, tables["instruments"], tables["stock_splits"], currencies, as_of
    )
    return cash.value_foreign_holdings_in_roubles(
        trades, cash.compute_fx_rates(book.ledger, as_of), book.quotes, as_of
    )


def income_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's expected dividends and coupons from issuer announcements and its holdings."""
    tables = Tables(spark, data_dir)
    (operations, book), splits = (
        _load_operations_and_book(tables, as_of),
        tables["stock_splits"],
    )
    trades = cash.prepare_security_trades(
        operations, tables["instruments"], splits, CURRENCIES, as_of
    )
    rates = cash.compute_fx_rates(book.ledger, as_of)
    return income.build_income_calendar(
        tables["income_announcements"], trades, splits, rates, as_of
    )


def daily_cash_positions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Reconstruct daily cash flows and balances per account and currency from operations."""
    tables = Tables(spark, data_dir)
    return cash.compute_daily_cash_positions(
        current_operations(tables["raw_operations"]), tables["instruments"], as_of
    )


def daily_net_worth(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's daily net worth in roubles across cash, rouble securities and foreign securities."""
    tables = Tables(spark, data_dir)
    operations, quotes = materialize_concurrently(
        operations=cash.done(current_operations(tables["raw_operations"])),
        quotes=daily_quotes(tables["quotes"], as_of),
    )
    book = Book(build_ledger(operations, tables["instruments"]), tables, as_of)
    return net_worth.compute_daily_net_worth(
        cash.compute_daily_cash_positions(operations, tables["instruments"], as_of),
        cash.prepare_security_trades(
            operations, tables["instruments"], tables["stock_splits"], CURRENCIES, as_of
        ),
        quotes,
        derive_trade_implied_quotes(book.trades, quotes),
        cash.compute_fx_rates(book.ledger, as_of),
        as_of,
    )


def monthly_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write each account's monthly cash flows and month-end figures, partitioned by month, and return the table."""
    operations, book = _load_operations_and_book(Tables(spark, data_dir), as_of)
    path = f"{output or create_scratch_folder(spark, 'statements')}/statements"
    return overwrite_partitions(
        cash.build_monthly_statement(operations, book.month_end_curve, as_of),
        path,
        "month",
    )


def _load_operations_and_book(tables: Tables, as_of: date) -> tuple[DataFrame, Book]:
    """Return all current operations and a book of the ledger-eligible ones, from a single pass over the feed."""
    operations = current_operations(tables["raw_operations"])
    return operations, Book(
        build_ledger(operations, tables["instruments"]), tables, as_of
    )
