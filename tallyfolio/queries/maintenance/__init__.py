"""Nightly maintenance queries: the collection backlog, initial table loads and incremental updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.functions.dates import date_literal
from tallyfolio.operators import ledger
from tallyfolio.plans import backlog, merges, restatements
from tallyfolio.plans.book import FEED_TABLES, Book, load_feed_ledger
from tallyfolio.plans.nightly import RollingValuation
from tallyfolio.settings import AS_OF
from tallyfolio.sources.broker import get_fetched_accounts, get_latest_histories
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import fingerprint
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import (
    materialize,
    materialize_concurrently,
    create_scratch_folder,
)
from tallyfolio.storage.versioned import VersionedTable


def collection_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required broker and quote site requests that have no parseable response yet."""
    tables = Tables(spark, data_dir)
    return backlog.build_collection_backlog(tables, load_feed_ledger(tables))


def current_operations(
    spark: SparkSession, data_dir: str, *, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Upsert the feed in arrival-time batches into a table of each operation's latest state, and return the table."""
    table = merges.get_operations_table(
        spark, f"{output or create_scratch_folder(spark, 'merge')}/operations"
    )
    for batch in merges.split_by_arrival_time(
        Tables(spark, data_dir)["raw_operations"], batches
    ):
        merges.upsert_feed_batch(table, batch)
    return table.read()


def ledger_refetch_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the feed ledger, merge in the fetched histories, and return the result with each row's ``change``."""
    tables = Tables(spark, data_dir)
    path = f"{output or create_scratch_folder(spark, 'merge')}/merged_ledger"
    histories, table = run_concurrently(
        spark,
        lambda: get_latest_histories(tables["operation_payloads"]),
        lambda: VersionedTable.create(
            path, load_feed_ledger(tables), ledger.OPERATION_KEY
        ),
    )
    changes = merges.merge_refetched(table, histories, tables["instruments"]).select(
        "account", "id", "change"
    )
    return (
        table.read()
        .join(changes, ["account", "id"], "left")
        .fillna({"change": "untouched"})
    )


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the fetched histories against the feed ledger; return inserts, updates and deletes with their cash impact."""
    tables = Tables(spark, data_dir)
    histories = get_latest_histories(tables["operation_payloads"])
    refetched_ledger = merges.build_refetched_ledger(histories, tables["instruments"])
    feed_ledger = load_feed_ledger(tables, accounts=get_fetched_accounts(histories))
    return ledger.compare_ledgers(feed_ledger, refetched_ledger).filter(
        col("change") != "same"
    )


def valuation_daily_append(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    nights: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write the valuation ``nights`` days before ``as_of``, advance it daily, and return the appended rows."""
    book = Book.load(spark, data_dir, as_of)
    start = as_of - timedelta(days=nights)
    trades, quotes = materialize_concurrently(trades=book.trades, quotes=book.quotes)
    valuation = RollingValuation(
        spark, f"{output or create_scratch_folder(spark, 'nightly')}/rolling_valuation"
    )
    valuation.roll_to(trades, quotes, start)
    for day_offset in range(nights):
        valuation.advance(trades, quotes, start + timedelta(days=day_offset + 1))
    return valuation.read().filter(col("date") >= start)


def nightly_valuation_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    nights_ago: Sequence[int] = (16, 2, 1, 0),
    output: str | None = None,
) -> DataFrame:
    """Replay nightly runs on point-in-time feed records and splits; return the rows added after the first run."""
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "catch-up")
    operations = merges.get_operations_table(spark, f"{output}/known_operations")
    valuation = RollingValuation(spark, f"{output}/caught_up_valuation")
    run_dates = sorted(as_of - timedelta(days=nights) for nights in nights_ago)
    received_at = col("received_at")
    for run_date in run_dates:
        if (watermark := valuation.reached()) < run_date:
            is_new = (received_at >= date_literal(watermark)) & (received_at < run_date)
            merges.upsert_feed_batch(
                operations, tables["raw_operations"].filter(is_new)
            )
            market = {name: tables[name] for name in ("quotes", "instruments")}
            market["stock_splits"] = tables["stock_splits"].filter(
                col("date") < run_date
            )
            valuation.follow(
                operations,
                market,
                run_date,
                lambda df: ledger.build_ledger(df, tables["instruments"]),
            )
    return valuation.read_by_run().filter(col("as_of") > run_dates[0])


def late_operation_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    reported_on: date = date(2024, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Write the return curve as known on ``reported_on``, restate it for late-arriving data, and return the changes."""
    tables = Tables(spark, data_dir)
    feed = tables["raw_operations"]
    was_received = col("received_at") < reported_on
    reported_ledger = ledger.build_ledger_from_feed(
        feed.filter(was_received), tables["instruments"]
    )
    reported_book = Book(reported_ledger, tables, reported_on)
    table = restatements.store_curve(
        reported_book,
        _get_restatement_path(tables, output, "return_curve", reported_on),
    )

    affected_accounts = materialize(
        restatements.find_accounts_to_restate(feed, reported_on), "affected"
    )
    curve = Book.load(
        spark, data_dir, reported_on, accounts=affected_accounts
    ).return_curve
    return restatements.restate_curve(table, 1, affected_accounts, curve)


def split_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    listed_before: date = date(2024, 1, 1),
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write positions using splits before ``listed_before``, restate them for later splits, and return the changes."""
    tables = Tables(spark, data_dir)
    book = Book(materialize(load_feed_ledger(tables), "ledger"), tables, as_of)
    splits = tables["stock_splits"]
    was_listed = col("date") < listed_before
    path = _get_restatement_path(tables, output, "position_spans", listed_before, as_of)
    table = restatements.store_positions(
        replace(book, market={"stock_splits": splits.filter(was_listed)}), path
    )
    return restatements.restate_positions(table, 1, book, splits.filter(~was_listed))


def _get_restatement_path(
    tables: Tables, output: str | None, name: str, *dates: date
) -> str:
    """Return a path unique to the input files and dates, which determine both the original and restated versions."""
    input_fingerprint = fingerprint(
        tables.spark, [tables.path(table) for table in FEED_TABLES], *dates
    )
    return f"{output or create_scratch_folder(tables.spark, 'restatement')}/{name}/{dates[0]}-{input_fingerprint}"
