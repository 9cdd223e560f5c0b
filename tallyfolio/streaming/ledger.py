"""The settled ledger, incrementally updated from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.functions.dates import explode_months
from tallyfolio.operators.ledger import (
    OPERATION_KEY,
    STATE_COLUMNS,
    build_ledger,
    get_latest_messages,
    parse_feed,
)
from tallyfolio.plans.merges import get_ledger_table
from tallyfolio.streaming.batches import start_foreach_batch


def stream_operation_updates(feed: DataFrame) -> DataFrame:
    """Stream the latest state of each operation that appears in a micro-batch.

    State is kept in Spark's state store, so an out-of-order message never overwrites a newer one and the stored
    ledger doesn't need to be read. ``is_repeat`` flags operations that an earlier batch may have stored, with a
    timestamp between ``earliest_dt`` and ``latest_dt``.
    """
    extra_aggs = (
        (count("*") > 1).alias("is_repeat"),
        F.min("dt").alias("earliest_dt"),
        F.max("dt").alias("latest_dt"),
    )
    return get_latest_messages(parse_feed(feed), STATE_COLUMNS, *extra_aggs)


class LedgerStream:
    """Upserts settled and corrected operations into a stored ledger, and deletes cancelled ones."""

    def __init__(self, path: str, instruments: DataFrame):
        self.path = path
        self.instruments = instruments
        self.table = get_ledger_table(instruments.sparkSession, f"{path}/ledger")

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the feed, resuming from the checkpoint if there is one."""
        return start_foreach_batch(
            stream_operation_updates(feed), self.path, self.apply, interval
        )

    def read(self) -> DataFrame:
        """Return the current ledger."""
        return self.table.read()

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch from ``stream_operation_updates``."""
        self.table.commit(
            batch_id,
            build_ledger(updates, self.instruments),
            replacing=updates.filter("is_repeat"),
        )
        self.table.compact()

    def taken_back(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that a batch replaced or deleted, so that downstream jobs can retract them.

        Only the affected month partitions are read.
        """
        repeated_operations = updates.filter("is_repeat")
        partitions = self.table.parts_of(
            repeated_operations.select(
                explode_months("earliest_dt", "latest_dt").alias("dt")
            )
        )
        return self.table.read(batch_id - 1, partitions).join(
            repeated_operations, list(OPERATION_KEY), "left_semi"
        )
