"""Positions and profit for each account, incrementally updated from the operation and quote streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyfolio import schemas
from tallyfolio.functions.numbers import as_quantity, sum_money, total
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import HOLDING_KEY, filter_open_positions
from tallyfolio.operators.trades import prepare_trades
from tallyfolio.operators.valuation import profit_money
from tallyfolio.storage.files import store_table
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.versioned import VersionedTable
from tallyfolio.streaming.batches import start_foreach_batch
from tallyfolio.streaming.ledger import LedgerStream, stream_operation_updates


class PositionStream:
    """Applies each batch's added and retracted trades to the stored totals, and reprices newly quoted securities.

    Both inputs feed one query, so the positions table has a single writer. It is hash-partitioned by security into
    ``buckets`` buckets, and a batch reads only the affected ones. The bucket count must not change for the lifetime
    of the table. Nor may the stock splits, since a trade must be retracted in the same units in which it was added.
    """

    def __init__(
        self, path: str, instruments: DataFrame, splits: DataFrame, buckets: int = 32
    ):
        self.spark = instruments.sparkSession
        self.path = path
        self.splits = splits
        self.ledger = LedgerStream(path, instruments)
        self.prices = VersionedTable(
            self.spark, f"{path}/prices", schemas.LATEST_PRICES, ["isin"]
        )
        bucket = pmod(xxhash64("isin"), lit(buckets))
        self.table = VersionedTable(
            self.spark, f"{path}/positions", schemas.LIVE_POSITIONS, HOLDING_KEY, bucket
        )

    def start(
        self, feed: DataFrame, quotes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming both streams, resuming from the checkpoint if there is one."""
        latest_quote = F.max(
            struct(col("dt").alias("quote_dt"), "close_price", "isin")
        ).alias("quote")
        prices = (
            quotes.filter(col("close_price").isNotNull())
            .groupBy("isin")
            .agg(latest_quote)
            .select("quote")
        )
        events = stream_operation_updates(feed).unionByName(
            prices, allowMissingColumns=True
        )
        return start_foreach_batch(events, self.path, self.apply, interval)

    def read(self) -> DataFrame:
        """Return the current open positions. Closed positions remain in storage because their cost carries over."""
        return filter_open_positions(self.table.read())

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of operation updates and latest security prices."""
        is_quote = col("quote").isNotNull()
        deltas, _ = run_concurrently(
            self.spark,
            lambda: self._apply_operations(events.filter(~is_quote), batch_id),
            lambda: self._apply_quotes(
                events.filter(is_quote).select("quote.*"), batch_id
            ),
        )
        # Only positions that were traded or repriced are shuffled and written.
        repriced_isins = self.prices.added_by(batch_id).select("isin")
        buckets = self.table.parts_of(repriced_isins.union(deltas.select("isin")))
        existing_df = self.table.read(batch_id - 1, buckets).select(*deltas.columns)
        traded_only_df = existing_df.join(
            lookup_join(deltas, repriced_isins, ["isin"], "left_anti"),
            list(HOLDING_KEY),
            "left_semi",
        )
        affected_df = lookup_join(
            existing_df, repriced_isins, ["isin"], "left_semi"
        ).unionByName(traded_only_df)
        totals = _sum_positions(affected_df.unionByName(deltas))
        valued_df = lookup_join(
            totals, self.prices.read(batch_id), ["isin"]
        ).withColumn("profit_money", profit_money())
        self.table.commit(batch_id, valued_df, replacing=affected_df)
        self.table.compact()

    def _apply_operations(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Update the ledger and return the resulting delta for each position."""

        def compute_deltas(ledger: DataFrame, sign: int) -> DataFrame:
            trades = prepare_trades(
                ledger.filter(col("isin").isNotNull()), self.splits, as_of=None
            )
            quantity = sign * col("count")
            buy_price = -sign * col("total_price")
            return trades.select(
                *HOLDING_KEY, quantity.alias("quantity"), buy_price.alias("buy_price")
            )

        self.ledger.apply(updates, batch_id)
        added_rows = self.ledger.table.added_by(batch_id)
        retracted_rows = self.ledger.taken_back(updates, batch_id)
        deltas = _sum_positions(
            compute_deltas(added_rows, 1).unionByName(
                compute_deltas(retracted_rows, -1)
            )
        )
        return store_table(deltas, f"{self.path}/batch-positions")

    def _apply_quotes(self, prices: DataFrame, batch_id: int) -> None:
        self.prices.commit(batch_id, prices, replacing=prices)
        self.prices.compact()


def _sum_positions(df: DataFrame) -> DataFrame:
    return df.groupBy(*HOLDING_KEY).agg(
        as_quantity(total("quantity")).alias("quantity"),
        sum_money("buy_price").alias("buy_price"),
    )
