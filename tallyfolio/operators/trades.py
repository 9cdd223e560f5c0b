"""Derive signed, split-adjusted trades from the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyfolio.functions.dates import to_calendar_date
from tallyfolio.operators.splits import adjust_for_splits
from tallyfolio.settings import BUY_TYPES, TRADE_TYPES

TRADE_COLUMNS = (
    "account",
    "id",
    "dt",
    "date",
    "operation_type",
    "instrument_type",
    "figi",
    "ticker",
    "isin",
    "count",
    "unit_price",
    "total_price",
    "commission",
    "factor",
)


def is_trade() -> Column:
    """Return whether an operation is a buy or a sell."""
    return col("operation_type").isin(*TRADE_TYPES)


def is_buy() -> Column:
    """Return whether an operation is a buy, paid with the account's cash or by card."""
    return col("operation_type").isin(*BUY_TYPES)


def is_sell() -> Column:
    """Return whether an operation is a sell."""
    return col("operation_type") == "sell"


def before(df: DataFrame, as_of: date | None) -> DataFrame:
    """Keep rows with ``dt`` strictly before ``as_of``, since that day is incomplete. ``None`` keeps all rows."""
    return df if as_of is None else df.filter(col("dt") < as_of)


def filter_trades(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to buys and sells, add ``date`` and normalize card purchases to ``buy``."""
    side = when(is_sell(), "sell").otherwise("buy")
    return ledger.filter(is_trade()).withColumns(
        {"operation_type": side, "date": to_calendar_date("dt")}
    )


def with_signed_counts(trades: DataFrame) -> DataFrame:
    """Negate ``count`` for sells so that it represents the change in units held."""
    return trades.withColumn(
        "count", when(is_sell(), -col("count")).otherwise(col("count"))
    )


def prepare_trades(
    ledger: DataFrame, splits: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the signed, split-adjusted trades before ``as_of``."""
    trades = with_signed_counts(filter_trades(before(ledger, as_of)))
    return adjust_for_splits(trades, splits).select(*TRADE_COLUMNS)
