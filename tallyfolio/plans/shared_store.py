"""Run reports against a persistent store of CSV ledgers and prices shared across runs.

Unlike ``run_reports``, which depends only on its input tables, this treats the files as the source of truth. A run
updates the files it has responses for, then reports from their current contents. A security therefore keeps a chart
from an earlier run, and manual corrections and ledgers added by other tools take effect.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tallyfolio.operators.instruments import get_ledger_securities
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import filter_accounts
from tallyfolio.operators.reports import filter_snapshot_candidates, get_latest_snapshot
from tallyfolio.plans.export import LedgerExport
from tallyfolio.plans.refresh import (
    MARKET_LOG_TABLES,
    MarketResponses,
    PriceFiles,
    QuoteRefresh,
)
from tallyfolio.plans.report_run import (
    REQUIRED_TABLES,
    Run,
    RunSettings,
    validate_inputs,
    run_scan_reports,
)
from tallyfolio.sources.broker import get_accounts_by_type
from tallyfolio.sources.folders import (
    Keys,
    ScanResult,
    scan_ledger_folder,
    scan_quote_folder,
)
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import fingerprint
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import materialize


class StoreRun(NamedTuple):
    """A run's ``reports`` and the ``name`` that identifies its price refreshes in the store."""

    name: str
    reports: Run


def run_in_store(
    spark: SparkSession, settings: RunSettings, collected_since: datetime | None = None
) -> StoreRun:
    """Export all ledgers to ``settings.output_dir``, then refresh prices and write reports for the selected accounts.

    A new store is seeded from the ``quotes`` table. Searches and charts fetched before ``collected_since`` are ignored
    as stale. Reporting lists and reads only the selected accounts' folders and their securities' prices. Runs are
    idempotent and safe to retry after a failure. Concurrent runs against the same store are not supported.
    """
    tables = Tables(spark, settings.input_dir)
    output = settings.output_dir
    input_paths, splits = validate_inputs(tables, REQUIRED_TABLES, settings)
    run_name = fingerprint(spark, input_paths, settings.choice, collected_since)
    prices = PriceFiles(spark, output)

    def export_and_build_refresh() -> tuple[ScanResult, DataFrame, QuoteRefresh]:
        export = LedgerExport(tables, output)
        export.write(materialize(export.ledger, "ledger"))
        operations = scan_ledger_folder(
            spark, export.store.path, _select_account_keys(tables, export, settings)
        ).stored()
        isins = materialize(get_ledger_securities(operations.rows), "wanted")
        responses = MarketResponses.decode(
            _get_recent_responses(tables, collected_since), isins
        )
        return operations, isins, QuoteRefresh(responses, isins, output)

    # Seed the store concurrently: the seed prices aren't needed until the refresh overwrites them.
    (operations, isins, refresh), _ = run_concurrently(
        spark,
        export_and_build_refresh,
        lambda: prices.seed()
        or prices.start(tables["quotes"], fingerprint(spark, [tables.path("quotes")])),
    )
    refresh.overwrite(run_name)
    quotes = scan_quote_folder(spark, prices.store.path, isins)
    return StoreRun(run_name, run_scan_reports(settings, operations, quotes, splits))


def get_latest_prices_by_run(*runs: StoreRun) -> DataFrame:
    """Return the last run's latest positions.

    ``price_run`` is the 1-based index in ``runs`` of the run that last refreshed each price, or 0 if none did.
    """
    reports = runs[-1].reports
    refreshes = PriceFiles(reports.spark, reports.output_dir).refreshes.read()
    run_index = (
        array_position(lit([run.name for run in runs]), col("run"))
        .cast("int")
        .alias("price_run")
    )
    latest = get_latest_snapshot(filter_snapshot_candidates(reports["valuation"]))
    return lookup_join(latest, refreshes.select("isin", run_index), ["isin"]).fillna(
        {"price_run": 0}
    )


def _select_account_keys(
    tables: Tables, export: LedgerExport, settings: RunSettings
) -> Keys:
    """Return the selected accounts. Those selected by id alone need only a folder; others must be in this export."""
    if not settings.account_type:
        return settings.accounts or export.exported
    accounts_of_type = get_accounts_by_type(
        tables["account_payloads"], settings.account_type
    )
    return filter_accounts(
        filter_accounts(export.exported, accounts_of_type), settings.accounts
    )


def _get_recent_responses(
    tables: Tables, since: datetime | None
) -> dict[str, DataFrame]:
    logs = {name: tables[name] for name in MARKET_LOG_TABLES}
    if since:
        is_recent = col("fetched_at") >= lit(since.isoformat()).cast("timestamp_ntz")
        logs |= {name: logs[name].filter(is_recent) for name in ("searches", "charts")}
    return logs
