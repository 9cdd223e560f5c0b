"""Position queries, from netted trades to daily positions per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import activity, lots, positions
from tallyfolio.operators.positions import INSTRUMENT_COLUMNS, POSITION_COLUMNS
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF


def daily_net_flows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Net trades by account, instrument and day, with running totals of quantity and cash invested."""
    return positions.compute_daily_net_flows(Book.load(spark, data_dir, as_of).trades)


def running_quantity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the running quantity per instrument after each trade date. Short positions are negative."""
    return daily_net_flows(spark, data_dir, as_of=as_of).select(
        "account", "date", *INSTRUMENT_COLUMNS, "quantity"
    )


def running_cost(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the cumulative net cash invested per instrument after each trade date."""
    return daily_net_flows(spark, data_dir, as_of=as_of).select(
        "account", "date", *INSTRUMENT_COLUMNS, "buy_price"
    )


def average_cost(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the break-even price of each open position after each trade date."""
    open_positions_df = positions.filter_open_positions(
        daily_net_flows(spark, data_dir, as_of=as_of)
    )
    return positions.with_average_cost(open_positions_df).select(*POSITION_COLUMNS)


def densify_positions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forward-fill each traded security's state to every calendar day, including closed and short positions."""
    spans = positions.build_state_spans(
        daily_net_flows(spark, data_dir, as_of=as_of), as_of
    )
    return positions.explode_spans_by_day(spans).select(
        "account", "date", *INSTRUMENT_COLUMNS, "quantity", "buy_price"
    )


def open_positions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the open position history as spans, with one row per date range between trades."""
    return Book.load(spark, data_dir, as_of).spans


def daily_positions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's positions and net cash invested for every calendar day."""
    return positions.build_daily_positions(Book.load(spark, data_dir, as_of).spans)


def calendar_spine(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return every calendar day from each account's first trade through the last report day."""
    spine = positions.build_calendar_spine(
        Book.load(spark, data_dir, as_of).trades, as_of
    )
    return positions.explode_spans_by_day(spine).select("account", "date")


def account_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count trades and open positions per account and calendar day."""
    book = Book.load(spark, data_dir, as_of)
    return positions.build_account_calendar(book.trades, book.spans, as_of)


def holding_periods(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each continuous period in which an account was long or short a security."""
    return lots.compute_holding_periods(Book.load(spark, data_dir, as_of).trades, as_of)


def cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Group accounts by first trade month and count those still trading and still holding in each later month."""
    book = Book.load(spark, data_dir, as_of)
    return activity.compute_cohort_retention(book.trades, book.spans, as_of)
