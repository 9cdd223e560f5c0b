"""Per-account sessions of order activity, updated incrementally from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from tallyfolio import schemas
from tallyfolio.functions.dates import to_calendar_date, explode_days, month_number
from tallyfolio.operators.activity import (
    filter_order_messages,
    session_gap_interval,
    trading_sessions,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.storage.files import store_table
from tallyfolio.storage.versioned import VersionedTable
from tallyfolio.streaming.batches import start_foreach_batch

# Partition for sessions that span a month boundary.
_CROSS_MONTH_PARTITION = 0


class SessionStream:
    """Recomputes the sessions affected by each micro-batch, reading only the relevant monthly partitions.

    In-order messages affect only the open session; a late message may also merge two earlier ones. Spark's
    session windows aren't suitable here, as they require a watermark and don't support distinct counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        start_month, end_month, received_month = map(
            month_number, ("session_start", "session_end", "received_at")
        )
        partition = when(start_month == end_month, start_month).otherwise(
            _CROSS_MONTH_PARTITION
        )
        self.messages = VersionedTable(
            spark, f"{path}/messages", schemas.ORDER_MESSAGES, (), received_month
        )
        self.table = VersionedTable(
            spark,
            f"{path}/sessions",
            schemas.SESSIONS,
            ["account", "session_start"],
            partition,
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint under ``self.path``."""
        return start_foreach_batch(
            filter_order_messages(feed), self.path, self.apply, interval
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including open ones."""
        return self.table.read()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch from ``filter_order_messages`` and recompute the affected sessions."""
        self.messages.commit(batch_id, messages.distinct())
        start = col("session_start")
        end = col("session_end")
        received_at = col("received_at")
        since, until = col("since"), col("until")
        batch_ranges = messages.groupBy(
            "account", to_calendar_date(received_at).alias("day")
        )
        batch_ranges = batch_ranges.agg(
            F.min(received_at).alias("since"), F.max(received_at).alias("until")
        )

        gap_bounds = explode(
            array(
                received_at - session_gap_interval(),
                received_at + session_gap_interval(),
            )
        ).alias("received_at")
        candidate_sessions = self.table.read(
            batch_id - 1,
            [
                _CROSS_MONTH_PARTITION,
                *self.messages.parts_of(messages.select(gap_bounds)),
            ],
        )
        candidate_sessions = candidate_sessions.withColumn(
            "day",
            explode_days(
                to_calendar_date(start - session_gap_interval()),
                to_calendar_date(end + session_gap_interval()),
            ),
        )
        within_gap = (start - session_gap_interval() <= until) & (
            end + session_gap_interval() >= since
        )
        affected_sessions = lookup_join(
            candidate_sessions,
            batch_ranges,
            ["account", "day"],
            "left_semi",
            within_gap,
        ).select("account", start, end)
        affected_sessions = store_table(
            affected_sessions.distinct(), f"{self.path}/batch-sessions"
        )

        recompute_ranges = batch_ranges.union(
            affected_sessions.select(
                "account",
                explode_days(to_calendar_date(start), to_calendar_date(end)),
                start,
                end,
            )
        )
        stored_messages = self.messages.read(
            batch_id,
            self.messages.parts_of(
                recompute_ranges.withColumnRenamed("day", "received_at")
            ),
        )
        stored_messages = stored_messages.withColumn(
            "day", to_calendar_date(received_at)
        )
        affected_messages = lookup_join(
            stored_messages,
            recompute_ranges,
            ["account", "day"],
            "left_semi",
            received_at.between(since, until),
        )
        self.table.commit(
            batch_id, trading_sessions(affected_messages), replacing=affected_sessions
        )
        self.messages.compact()
        self.table.compact()
