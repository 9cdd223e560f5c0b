"""Daily candles for each security, incrementally updated from the trades of all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfolio import schemas
from tallyfolio.operators.activity import filter_market_trades, trade_candles
from tallyfolio.operators.joins import lookup_join
from tallyfolio.storage.files import store_table
from tallyfolio.storage.versioned import VersionedTable
from tallyfolio.streaming.batches import start_foreach_batch
from tallyfolio.streaming.ledger import LedgerStream, stream_operation_updates

CANDLE_KEY = ("isin", "date")


class CandleStream:
    """Recomputes the candles affected by a batch's added or retracted trades.

    A high or low can't be retracted using the candle alone, so the job also maintains the ledger. Each batch
    reads only the ledger's affected month partitions.
    """

    def __init__(self, path: str, instruments: DataFrame):
        self.path = path
        self.ledger = LedgerStream(path, instruments)
        self.table = VersionedTable(
            instruments.sparkSession, f"{path}/candles", schemas.CANDLES, CANDLE_KEY
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, resuming from the checkpoint if there is one."""
        return start_foreach_batch(
            stream_operation_updates(feed), self.path, self.apply, interval
        )

    def read(self) -> DataFrame:
        """Return the current candles."""
        return self.table.read()

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch from ``stream_operation_updates``."""
        self.ledger.apply(updates, batch_id)
        changed_rows = self.ledger.table.added_by(batch_id).unionByName(
            self.ledger.taken_back(updates, batch_id)
        )
        affected_keys = store_table(
            filter_market_trades(changed_rows).select(*CANDLE_KEY).distinct(),
            f"{self.path}/batch-candles",
        )
        ledger_rows = self.ledger.table.read(
            batch_id,
            self.ledger.table.parts_of(affected_keys.withColumnRenamed("date", "dt")),
        )
        trades = lookup_join(
            filter_market_trades(ledger_rows), affected_keys, CANDLE_KEY, "left_semi"
        )
        self.table.commit(batch_id, trade_candles(trades), replacing=affected_keys)
        self.table.compact()
