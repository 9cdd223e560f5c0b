"""Build the ledger of settled operations from the broker's message feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, least, max_by, struct, when

from tallyfolio import schemas
from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import wall_clock
from tallyfolio.functions.numbers import as_money, as_quantity, zero_if_null
from tallyfolio.functions.text import normalize_broker_enum
from tallyfolio.operators.joins import lookup_join
from tallyfolio.settings import (
    BROKER_ENUMS,
    COMMISSION_TYPE,
    HISTORY_START,
    LEDGER_CURRENCY,
)

OPERATION_KEY = ("account", "id")
ENUM_COLUMNS = tuple(BROKER_ENUMS)
AMOUNT_COLUMNS = ("price", "payment", "quantity_executed", "commission")

# Columns of a parsed feed message that describe the operation's state.
STATE_COLUMNS = (
    "dt",
    "status",
    "operation_type",
    "instrument_type",
    "figi",
    "currency",
    *AMOUNT_COLUMNS,
)

# Ledger columns supplied by the broker; ticker and ISIN are looked up by FIGI.
LEDGER_VALUE_COLUMNS = (
    "dt",
    "operation_type",
    "instrument_type",
    "figi",
    "count",
    "unit_price",
    "total_price",
    "commission",
)


def normalize_feed_fields(feed: DataFrame) -> DataFrame:
    """Normalize enum values and flatten the commission struct to its amount."""
    normalized = with_expensive_columns(
        feed, {name: normalize_broker_enum(name) for name in ENUM_COLUMNS}
    )
    return normalized.withColumn("commission", col("commission.value"))


def with_operation_time(feed: DataFrame, date_from: date = HISTORY_START) -> DataFrame:
    """Add ``dt``, the local time parsed from the ``date`` string; null if it is invalid or before ``date_from``."""
    # ISO 8601 strings sort chronologically, so they can be compared without parsing.
    return with_expensive_columns(
        feed, {"dt": when(col("date") >= date_from.isoformat(), wall_clock("date"))}
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the ``STATE_COLUMNS`` of every feed row."""
    return with_operation_time(normalize_feed_fields(feed)).drop("date")


def get_latest_messages(
    messages: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` and ``received_at`` from each operation's latest message, plus any extra ``aggregates``.

    Partial aggregation merges any number of duplicates before the shuffle. Also supports streaming DataFrames.
    """
    # Joins infer this filter for only some plan branches. Applying it to all lets them share one scan and shuffle.
    messages = messages.filter(col("account").isNotNull())
    # This aggregation is sort-based, so id goes first: it has higher cardinality than account.
    latest = messages.groupBy("id", "account").agg(
        max_by(struct(*columns), "received_at").alias("latest"),
        F.max("received_at").alias("received_at"),
        *aggregates,
    )
    return latest.select("*", "latest.*").drop("latest")


def current_operations(feed: DataFrame) -> DataFrame:
    """Return the latest state of each operation. Messages are deduplicated before they are parsed."""
    raw_columns = ["date" if name == "dt" else name for name in STATE_COLUMNS]
    latest = get_latest_messages(
        feed, raw_columns, F.min("received_at").alias("first_received_at")
    )
    return parse_feed(latest).select(
        *OPERATION_KEY, *STATE_COLUMNS, "received_at", "first_received_at"
    )


def merge_operations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows of ``current_operations``, using the ``stored`` state where it is newer."""
    stored_row = col("old")
    joined = incoming.join(
        stored.select(*OPERATION_KEY, struct("*").alias("old")),
        list(OPERATION_KEY),
        "left",
    )
    is_stale = stored_row["received_at"] > col("received_at")
    latest_values = {
        name: when(is_stale, stored_row[name]).otherwise(col(name))
        for name in (*STATE_COLUMNS, "received_at")
    }
    first_received_at = least(stored_row["first_received_at"], "first_received_at")
    return joined.withColumns(
        {**latest_values, "first_received_at": first_received_at}
    ).drop("old")


def reject_reason(currency: str = LEDGER_CURRENCY) -> Column:
    """Return the reason an operation is excluded from the ``currency`` ledger, or null if it is included."""
    return (
        when(col("dt").isNull(), "bad_date")
        .when(~col("status").eqNullSafe("done"), "not_done")
        .when(
            ~col("currency").eqNullSafe(currency),
            "not_rouble" if currency == "rub" else f"not_{currency}",
        )
        .when(col("instrument_type").isNull(), "no_instrument")
        .when(col("operation_type") == COMMISSION_TYPE, "commission")
    )


def filter_settled_operations(
    operations: DataFrame, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Keep completed operations in ``currency`` with a valid date and an instrument, excluding broker commissions."""
    return operations.filter(reject_reason(currency).isNull())


def rejected_operations(
    operations: DataFrame, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Return the operations excluded by ``filter_settled_operations``, each with the first applicable reason."""
    rejected = operations.withColumn("reason", reject_reason(currency)).filter(
        col("reason").isNotNull()
    )
    return rejected.select(
        *OPERATION_KEY,
        "reason",
        "dt",
        "status",
        "operation_type",
        "currency",
        "payment",
    )


def normalize_operations(operations: DataFrame) -> DataFrame:
    """Select the columns the ledger needs and rename them to match the ledger schema."""
    return operations.select(
        *OPERATION_KEY,
        "dt",
        "operation_type",
        "instrument_type",
        "figi",
        as_quantity("quantity_executed").alias("count"),
        col("price").alias("unit_price"),
        col("payment").alias("total_price"),
        "commission",
    )


def with_instruments(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Look up ``ticker`` and ``isin`` by FIGI. Both are null for an unknown FIGI."""
    return lookup_join(df, instruments, ["figi"])


def build_ledger(
    operations: DataFrame, instruments: DataFrame, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Build the ledger from parsed operations, which may come from the feed or from fetched histories."""
    return _to_ledger_schema(
        filter_settled_operations(operations, currency), instruments
    )


def build_ledger_from_feed(
    feed: DataFrame, instruments: DataFrame, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Build the same ledger as ``build_ledger`` on the feed's ``current_operations``, with a smaller shuffle.

    A rejected message can't be dropped before the shuffle, because it may cancel an earlier one. It is kept as a
    tombstone instead, with only its key and arrival time.
    """
    payload = struct("dt", "operation_type", "instrument_type", "figi", *AMOUNT_COLUMNS)
    messages = parse_feed(feed).withColumn(
        "booked", when(reject_reason(currency).isNull(), payload)
    )
    settled = get_latest_messages(messages, ["booked"]).filter(
        col("booked").isNotNull()
    )
    return _to_ledger_schema(settled.select(*OPERATION_KEY, "booked.*"), instruments)


def _to_ledger_schema(settled: DataFrame, instruments: DataFrame) -> DataFrame:
    return with_instruments(normalize_operations(settled), instruments).select(
        *schemas.LEDGER.names
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate a fetched history by operation key, keeping the entry listed last."""
    grouped = history.filter(col("id").isNotNull()).groupBy(*OPERATION_KEY)
    return grouped.agg(max_by(struct(*STATE_COLUMNS), "position").alias("last")).select(
        *OPERATION_KEY, "last.*"
    )


def filter_accounts(
    df: DataFrame, accounts: DataFrame | Sequence[str] | None
) -> DataFrame:
    """Filter to ``accounts``, given as ids or as a DataFrame with an ``account`` column. ``None`` keeps all rows."""
    if accounts is None:
        return df
    if isinstance(accounts, DataFrame):
        return lookup_join(df, accounts.select("account"), ["account"], "left_semi")
    return df.filter(col("account").isin(*accounts))


def sort_chronologically(ledger: DataFrame) -> DataFrame:
    """Sort the ledger for storage. Range partitioning spreads a very large account over consecutive files."""
    return ledger.orderBy("account", "dt", "id")


def compare_ledgers(
    old: DataFrame, new: DataFrame, columns: Sequence[str] = LEDGER_VALUE_COLUMNS
) -> DataFrame:
    """Diff two ledgers on ``columns``, labelling each operation added, removed, changed or same, with its cash effect."""

    def pack_columns(ledger: DataFrame, alias: str) -> DataFrame:
        return ledger.select(*OPERATION_KEY, struct(*columns).alias(alias))

    old_row, new_row = col("old"), col("new")
    changed_fields = concat_ws(
        ",", *[when(~old_row[name].eqNullSafe(new_row[name]), name) for name in columns]
    )
    change_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(changed_fields != "", "changed")
        .otherwise("same")
    )
    joined = (
        pack_columns(old, "old")
        .join(pack_columns(new, "new"), list(OPERATION_KEY), "full")
        .withColumn("change", change_type)
    )
    return joined.select(
        *OPERATION_KEY,
        "change",
        when(col("change") == "changed", changed_fields).alias("changed_fields"),
        coalesce(new_row["dt"], old_row["dt"]).alias("dt"),
        as_money(
            zero_if_null(new_row["total_price"]) - zero_if_null(old_row["total_price"])
        ).alias("cash_effect"),
    )
