"""Queries for stock splits and the steps that derive trades from the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.operators import splits, trades
from tallyfolio.plans.book import Book, load_feed_ledger
from tallyfolio.settings import AS_OF
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import write_table
from tallyfolio.storage.scratch import create_scratch_folder


def splits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained split list, returning all rows with ``problem`` set on invalid ones."""
    return splits.validate_splits(Tables(spark, data_dir)["stock_splits"])


def split_schedule(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return adjustment factors per security and trade date range, writing invalid rows to ``rejected_splits``."""
    validated_splits = splits_table(spark, data_dir)
    rejected_splits = validated_splits.filter(col("problem").isNotNull())
    write_table(
        rejected_splits,
        f"{output or create_scratch_folder(spark, 'splits')}/rejected_splits",
    )
    return splits.split_schedule(validated_splits)


def as_of_cutoff(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the ledger entries dated strictly before the report date ``as_of``."""
    return trades.before(load_feed_ledger(Tables(spark, data_dir)), as_of)


def trade_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's buys and sells as booked, treating card purchases as buys."""
    return trades.filter_trades(load_feed_ledger(Tables(spark, data_dir)))


def signed_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's signed quantity, before split adjustment."""
    return trades.with_signed_counts(trade_filter(spark, data_dir)).select(
        "account", "id", "isin", "operation_type", "count"
    )


def split_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's quantity and price, both as booked and adjusted for all later splits."""
    booked_trades = trade_filter(spark, data_dir).withColumns(
        {"booked_count": col("count"), "booked_price": col("unit_price")}
    )
    return splits.adjust_for_splits(
        booked_trades, Tables(spark, data_dir)["stock_splits"]
    ).select(
        "account",
        "id",
        "isin",
        "date",
        "booked_count",
        "booked_price",
        "factor",
        "count",
        "unit_price",
    )


def prepare_trades(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the signed, split-adjusted trades before ``as_of`` that are used to build positions."""
    return Book.load(spark, data_dir, as_of).trades
