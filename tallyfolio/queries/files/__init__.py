"""Queries that read and write folders of CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyfolio.functions.dates import to_calendar_date
from tallyfolio.operators.quotes import daily_quotes
from tallyfolio.plans import report_run, shared_store
from tallyfolio.plans.book import Book, load_feed_ledger
from tallyfolio.plans.export import EXPORTED_ACCOUNTS
from tallyfolio.settings import AS_OF, COLLECTED_SINCE
from tallyfolio.sources import folders
from tallyfolio.sources.broker import get_latest_balance_responses, parse_cash_balances
from tallyfolio.sources.split_list import write_split_list
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.csv_store import (
    balance_store,
    ledger_store,
    load_small_files,
    quote_store,
)
from tallyfolio.storage.files import list_names
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import materialize_concurrently, create_scratch_folder


def quotes_directory_scan(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Read timestamped quotes from ``folder``, or the ``quote_files`` table by default, and add a date column."""
    return _scan_quotes(spark, data_dir, folder).rows.withColumn(
        "date", to_calendar_date("dt")
    )


def quote_folder_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return one quote per security and day from the quote files, quarantining lines without a valid timestamp."""
    rejects_path = (
        f"{output or create_scratch_folder(spark, 'scan')}/rejected_quote_lines"
    )
    return daily_quotes(
        _scan_quotes(spark, data_dir, folder).set_rejects_aside(rejects_path), as_of
    )


def ledger_folder_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    accounts: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read the per-account CSV ledgers into one typed table, quarantining lines without a valid timestamp."""
    rejects_path = (
        f"{output or create_scratch_folder(spark, 'scan')}/rejected_ledger_lines"
    )
    return _scan_ledgers(spark, data_dir, folder, accounts).set_rejects_aside(
        rejects_path
    )


def operations_csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize each account's CSV ledger: operation count, time range and rejected line count."""
    scan = _scan_ledgers(spark, data_dir, folder, accounts)
    return scan.lines.groupBy("account").agg(
        count("dt").alias("operations"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count_if(col("dt").isNull()).alias("rejected_lines"),
    )


def balance_folder_scan(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Read the cash balances stored alongside the per-account CSV ledgers."""
    if folder:
        return folders.scan_balance_folder(spark, folder)
    return folders.scan_balance_files(Tables(spark, data_dir)["ledger_files"])


def folder_holdings_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the holdings report for CSV-only accounts, priced from quote files and stored quotes."""
    tables = Tables(spark, data_dir)
    quotes = tables["quotes"].unionByName(
        folders.scan_quote_files(tables["quote_files"]).rows
    )
    market = {"stock_splits": tables["stock_splits"], "quotes": quotes}
    return Book(
        folders.scan_ledger_files(tables["ledger_files"]).rows, market, as_of
    ).holdings_summary


def folder_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Refresh prices and write all reports from the archived CSV ledgers; return one summary row per account."""
    settings = report_run.RunSettings(
        data_dir, output or create_scratch_folder(spark, "run"), as_of
    )
    run = report_run.run_archive_reports(spark, settings)
    return report_run.build_run_overview(run).join(
        report_run.build_refresh_overview(run), "account"
    )


def export_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run the main pipeline with a split file, rerun from only that file and the exports, and return the holdings."""
    output = output or create_scratch_folder(spark, "round-trip")
    # Write a new split file for each run, since existing ones may have been edited.
    split_file = f"{output}/splits/{len(list_names(spark, f'{output}/splits')) + 1}.csv"
    write_split_list(Tables(spark, data_dir)["stock_splits"], split_file)
    report_run.run_reports(
        spark, report_run.RunSettings(data_dir, output, as_of, split_file=split_file)
    )
    settings = report_run.RunSettings(
        f"{output}/operations", f"{output}/from_exports", as_of, split_file=split_file
    )
    accounts_path = f"{output}/{EXPORTED_ACCOUNTS}"
    rerun = report_run.run_folder_reports(
        spark, settings, f"{output}/quotes", account_table=accounts_path
    )
    return report_run.build_holdings_overview(rerun, rerun["quotes"])


def shared_store_report_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    account_type: str | None = "Main",
    accounts: Sequence[str] | None = None,
    collected_since: datetime = COLLECTED_SINCE,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run reports for all accounts, then a subset, in one store; return positions with the run that priced them.

    The second run selects ``accounts`` if given, and otherwise accounts of ``account_type``. It uses only searches
    and charts from ``collected_since`` onwards, so other securities keep the prices written by the first run.
    """
    full_settings = report_run.RunSettings(
        data_dir, output or create_scratch_folder(spark, "store"), as_of
    )
    subset_settings = replace(
        full_settings,
        accounts=accounts,
        account_type=None if accounts else account_type,
    )
    full_run = shared_store.run_in_store(spark, full_settings)
    return shared_store.get_latest_prices_by_run(
        full_run, shared_store.run_in_store(spark, subset_settings, collected_since)
    )


def account_csv_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the feed ledger and reported balances as CSV, partitioned by account; return the stored ledger.

    Every account in the inputs is overwritten, even if its resulting ledger or balances are empty.
    """
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "accounts")
    ledger_sink = ledger_store(spark, f"{output}/operations")
    balance_sink = balance_store(spark, f"{output}/balances")
    ledger, cash = materialize_concurrently(
        ledger=load_feed_ledger(tables),
        cash=parse_cash_balances(tables["balance_payloads"]),
    )
    run_concurrently(
        spark,
        lambda: ledger_sink.replace(ledger, keys=tables["raw_operations"]),
        lambda: balance_sink.replace(
            cash, keys=get_latest_balance_responses(tables["balance_payloads"])
        ),
    )
    return load_small_files(ledger_sink.read(), "stored-ledger")


def quotes_csv_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the price history as CSV, partitioned by ISIN, preserving other ISINs; return all stored quotes."""
    store = quote_store(
        spark, f"{output or create_scratch_folder(spark, 'quotes')}/quotes"
    )
    store.replace(Tables(spark, data_dir)["quotes"])
    return load_small_files(store.read(), "stored-quotes")


def _scan_quotes(
    spark: SparkSession, data_dir: str, folder: str | None
) -> folders.ScanResult:
    if folder:
        return folders.scan_quote_folder(spark, folder)
    return folders.scan_quote_files(Tables(spark, data_dir)["quote_files"])


def _scan_ledgers(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    accounts: Sequence[str] | None,
) -> folders.ScanResult:
    if folder:
        return folders.scan_ledger_folder(spark, folder, accounts)
    return folders.scan_ledger_files(Tables(spark, data_dir)["ledger_files"], accounts)
