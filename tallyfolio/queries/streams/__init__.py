"""Backfill queries that replay the stored tables through the streaming jobs and return the final output tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators.trades import before
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.scratch import create_scratch_folder
from tallyfolio.streaming.candles import CandleStream
from tallyfolio.streaming.inputs import replay
from tallyfolio.streaming.ledger import LedgerStream
from tallyfolio.streaming.positions import PositionStream
from tallyfolio.streaming.quotes import DailyQuoteStream, PriceAlertStream
from tallyfolio.streaming.sessions import SessionStream


def stream_settled_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed, including corrections and cancellations, and return the settled ledger."""
    tables = Tables(spark, data_dir)
    job = LedgerStream(
        create_scratch_folder(spark, "ledger-stream"), tables["instruments"]
    )
    job.start(replay(tables, "raw_operations")).awaitTermination()
    return job.read()


def stream_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all operations and quotes and return each open position with its profit."""
    tables = Tables(spark, data_dir)
    job = PositionStream(
        create_scratch_folder(spark, "position-stream"),
        tables["instruments"],
        tables["stock_splits"],
    )
    job.start(
        replay(tables, "raw_operations"), replay(tables, "quotes")
    ).awaitTermination()
    return job.read()


def stream_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quotes and return one quote per security and day."""
    job = DailyQuoteStream(spark, create_scratch_folder(spark, "quote-stream"))
    job.start(replay(Tables(spark, data_dir), "quotes")).awaitTermination()
    return job.read()


def stream_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trades from all accounts and return daily OHLC candles per security."""
    tables = Tables(spark, data_dir)
    job = CandleStream(
        create_scratch_folder(spark, "candle-stream"), tables["instruments"]
    )
    job.start(replay(tables, "raw_operations")).awaitTermination()
    return job.read()


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each account's sessions of continuous order activity."""
    job = SessionStream(spark, create_scratch_folder(spark, "session-stream"))
    job.start(replay(Tables(spark, data_dir), "raw_operations")).awaitTermination()
    return job.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Replay quotes before ``as_of`` and return alerts to holders for price drops of 5 percent or more."""
    job = PriceAlertStream(
        create_scratch_folder(spark, "alert-stream"),
        Book.load(spark, data_dir, as_of).spans,
    )
    job.start(
        before(replay(Tables(spark, data_dir), "quotes"), as_of)
    ).awaitTermination()
    return job.read()
