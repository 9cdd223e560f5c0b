"""Mark-to-market queries for daily positions, covering each intermediate step and the stored valuation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import valuation
from tallyfolio.plans.book import Book
from tallyfolio.plans.stored_valuation import StoredValuation
from tallyfolio.settings import AS_OF
from tallyfolio.storage.scratch import create_scratch_folder


def attach_quotes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Join daily positions to same-day quotes, which are missing on weekends and during trading halts."""
    book = Book.load(spark, data_dir, as_of)
    return valuation.attach_quotes(book.spans, book.quotes)


def forward_fill_quotes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return daily positions with each quote field forward-filled from the last holding day with a non-null value."""
    return Book.load(spark, data_dir, as_of).valuation.drop(
        "profit_money", "profit_percent"
    )


def value_positions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return daily positions with forward-filled quotes and profit, without storing the result."""
    return Book.load(spark, data_dir, as_of).valuation


def position_profit(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each daily position's profit as an amount and as a percentage of the cash invested."""
    valuation_df = Book.load(spark, data_dir, as_of).valuation
    return valuation_df.select(
        "account", "date", "figi", "instrument_type", "profit_money", "profit_percent"
    )


def position_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the valuation for reports to ``output/valuation``, partitioned by month, replacing any existing one."""
    stored_valuation = StoredValuation(
        spark, f"{output or create_scratch_folder(spark, 'valuation')}/valuation"
    )
    stored_valuation.replace(Book.load(spark, data_dir, as_of).priced_spans, as_of)
    return stored_valuation.read(as_of)
