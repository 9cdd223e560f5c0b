"""Restate stored history for late-arriving operations or new splits, without a full rebuild.

Each restatement is committed as one table version and diffed against the previous version. This makes it
idempotent: a rerun, even after a failure, writes no duplicates and returns the same changes.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import (
    OPERATION_KEY,
    filter_accounts,
    filter_settled_operations,
    parse_feed,
)
from tallyfolio.operators.positions import compare_holdings
from tallyfolio.operators.trades import before, is_trade
from tallyfolio.plans.book import Book
from tallyfolio.storage.versioned import VersionedTable


def store_curve(book: Book, path: str) -> VersionedTable:
    """Create a versioned return curve table that can be restated per account."""
    return VersionedTable.create(path, book.return_curve, ["account"])


def find_accounts_to_restate(feed: DataFrame, reported_on: date) -> DataFrame:
    """Return the accounts whose curve before ``reported_on`` may be affected by feed records received since.

    A record qualifies if the old or new state of its operation is a settled trade before that date.
    """
    trades = before(filter_settled_operations(parse_feed(feed)), reported_on).filter(
        is_trade()
    )
    late_keys = feed.filter(col("received_at") >= reported_on).select(*OPERATION_KEY)
    return (
        lookup_join(trades, late_keys, OPERATION_KEY, "left_semi")
        .select("account")
        .distinct()
    )


def restate_curve(
    table: VersionedTable, version: int, accounts: DataFrame, curve: DataFrame
) -> DataFrame:
    """Replace the stored rows of ``accounts`` with their new ``curve``, and return the days that changed."""
    table.commit(version, curve, replacing=accounts)

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        metrics = [
            col(metric).alias(f"{prefix}_{metric}")
            for metric in ("invested", "profit_money")
        ]
        return df.select("account", "date", *metrics)

    old_curve = prefix_metrics(
        filter_accounts(table.read(version - 1), accounts), "old"
    )
    joined = old_curve.join(
        prefix_metrics(table.added_by(version), "new"), ["account", "date"], "full"
    )
    same_invested = col("old_invested").eqNullSafe(col("new_invested"))
    return joined.filter(
        ~(same_invested & col("old_profit_money").eqNullSafe(col("new_profit_money")))
    )


def store_positions(book: Book, path: str) -> VersionedTable:
    """Create a versioned table of position spans that can be restated per security."""
    return VersionedTable.create(path, book.spans, ["isin"])


def restate_positions(
    table: VersionedTable, version: int, book: Book, new_splits: DataFrame
) -> DataFrame:
    """Rebuild securities with ``new_splits`` and return the changed holdings. ``book`` must include those splits."""
    securities = new_splits.select("isin").dropna().distinct()
    affected_book = replace(
        book, ledger=lookup_join(book.ledger, securities, ["isin"], "left_semi")
    )
    table.commit(version, affected_book.spans, replacing=securities)
    return compare_holdings(
        lookup_join(table.read(version - 1), securities, ["isin"], "left_semi"),
        table.added_by(version),
    )
