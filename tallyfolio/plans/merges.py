"""Merge feed batches into the operations table and refetched histories into the ledger table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfolio import schemas
from tallyfolio.functions.dates import month_number
from tallyfolio.operators.ledger import (
    LEDGER_VALUE_COLUMNS,
    OPERATION_KEY,
    build_ledger,
    compare_ledgers,
    current_operations,
    deduplicate_history,
    merge_operations,
    filter_accounts,
)
from tallyfolio.sources.broker import get_fetched_accounts, parse_history_operations
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.versioned import VersionedTable


def get_operations_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that stores the latest state of each operation."""
    return VersionedTable(spark, path, schemas.OPERATIONS, OPERATION_KEY)


def get_ledger_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned ledger table, partitioned by month."""
    return VersionedTable(
        spark, path, schemas.LEDGER, OPERATION_KEY, month_number("dt")
    )


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a stored feed into equal-length ``received_at`` intervals, with each row in exactly one batch."""
    epoch_seconds = (col("received_at") - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "long"
    )
    start, end = feed.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    interval = (end - start) // num_batches + 1
    for index in range(num_batches):
        yield feed.filter(
            epoch_seconds.between(
                start + index * interval, start + (index + 1) * interval - 1
            )
        )


def upsert_feed_batch(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert a feed batch into the operations table, writing only the operations present in the batch.

    The most recently received record is kept, whether existing or incoming, so upserts are idempotent and batches
    can arrive out of order.
    """
    version = table.next_version()
    incoming = current_operations(batch)
    if version == 0:
        table.commit(version, incoming)
        return
    incoming = materialize(incoming, "incoming")
    existing = materialize(table.matching(incoming), "known")
    table.commit(version, merge_operations(existing, incoming), replacing=existing)
    table.compact()


def build_refetched_ledger(histories: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build a ledger from fetched broker histories, deduplicated to one row per operation."""
    return build_ledger(
        deduplicate_history(parse_history_operations(histories)), instruments
    )


def merge_refetched(
    table: VersionedTable, histories: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Sync the fetched accounts in the ledger table with their histories and return each operation's change.

    Only the differences are written, in a single atomic commit, so no account is ever partially updated.
    """
    join_keys = list(OPERATION_KEY)
    change_type = col("change")
    refetched = materialize(
        build_refetched_ledger(histories, instruments), "fresh-ledger"
    )
    existing = filter_accounts(table.read(), get_fetched_accounts(histories))
    changes = materialize(
        compare_ledgers(existing, refetched, [*LEDGER_VALUE_COLUMNS, "ticker", "isin"]),
        "changes",
    )
    table.commit(
        table.next_version(),
        refetched.join(
            changes.filter(change_type.isin("added", "changed")), join_keys, "left_semi"
        ),
        replacing=changes.filter(change_type.isin("changed", "removed")),
    )
    table.compact()
    return changes
