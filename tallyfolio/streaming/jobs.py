"""Create and start streaming jobs by name, for use from the command line or a scheduler."""

from __future__ import annotations

from datetime import date

from pyspark.sql.streaming import StreamingQuery

from tallyfolio.plans.book import Book
from tallyfolio.sources.tables import Tables
from tallyfolio.streaming.candles import CandleStream
from tallyfolio.streaming.inputs import read_folder_stream
from tallyfolio.streaming.ledger import LedgerStream
from tallyfolio.streaming.positions import PositionStream
from tallyfolio.streaming.quotes import DailyQuoteStream, PriceAlertStream
from tallyfolio.streaming.sessions import SessionStream

StreamJob = (
    LedgerStream
    | PositionStream
    | CandleStream
    | SessionStream
    | DailyQuoteStream
    | PriceAlertStream
)

# Source tables for each job, in the argument order of its ``start`` method.
STREAMED_TABLES = {
    "settled_ledger": ("raw_operations",),
    "live_positions": ("raw_operations", "quotes"),
    "trade_candles": ("raw_operations",),
    "trading_sessions": ("raw_operations",),
    "daily_quotes": ("quotes",),
    "price_drop_alerts": ("quotes",),
}


def create_job(
    job_name: str, path: str, tables: Tables, as_of: date | None = None
) -> StreamJob:
    """Create a job that stores its tables under ``path``. Only alerts need ``as_of``, the cutoff date for holdings."""
    match job_name:
        case "settled_ledger":
            return LedgerStream(path, tables["instruments"])
        case "live_positions":
            return PositionStream(path, tables["instruments"], tables["stock_splits"])
        case "trade_candles":
            return CandleStream(path, tables["instruments"])
        case "trading_sessions":
            return SessionStream(tables.spark, path)
        case "daily_quotes":
            return DailyQuoteStream(tables.spark, path)
        case "price_drop_alerts":
            if as_of is None:
                raise ValueError(
                    "The alerts need as_of, the date up to which the holders are known."
                )
            return PriceAlertStream(
                path, Book.load(tables.spark, tables.folder, as_of).spans
            )
    raise ValueError(f"There is no streaming job called {job_name}.")


def start_landing_stream(
    job_name: str,
    path: str,
    tables: Tables,
    landing_path: str,
    interval: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Start a job on the Parquet files that land in ``landing_path/raw_operations`` and ``landing_path/quotes``."""
    streams = [
        read_folder_stream(tables.spark, table, f"{landing_path}/{table}")
        for table in STREAMED_TABLES[job_name]
    ]
    return create_job(job_name, path, tables, as_of).start(*streams, interval)
