"""Pipeline entry point: build all reports from collected broker and market responses in one restartable run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from tallyfolio.operators import reports
from tallyfolio.operators.instruments import get_ledger_securities
from tallyfolio.operators.joins import apply_bloom_filter, lookup_join
from tallyfolio.operators.ledger import build_ledger_from_feed, filter_accounts
from tallyfolio.operators.positions import (
    HOLDING_KEY,
    build_holding_spans,
    out_of_range_positions,
)
from tallyfolio.operators.quotes import daily_quotes
from tallyfolio.operators.trades import prepare_trades
from tallyfolio.operators.valuation import (
    repartition_by_key_and_month,
    price_spans,
    value_days,
)
from tallyfolio.plans.book import FEED_TABLES
from tallyfolio.plans.export import RESPONSE_TABLES, LedgerExport
from tallyfolio.plans.refresh import MARKET_LOG_TABLES, MarketResponses, QuoteRefresh
from tallyfolio.sources.broker import get_accounts_by_type
from tallyfolio.sources.folders import (
    ScanResult,
    scan_ledger_files,
    scan_ledger_folder,
    scan_quote_files,
    scan_quote_folder,
)
from tallyfolio.sources.split_list import read_split_list, splits_from_entries
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import (
    checksum,
    exists,
    fingerprint,
    is_complete,
    mark_complete,
    read_text,
    store_table,
    write_text,
)
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import get_checkpoint_folder

log = logging.getLogger(__name__)

REQUIRED_TABLES = (
    *RESPONSE_TABLES,
    "instruments",
    "stock_splits",
    "quotes",
    *MARKET_LOG_TABLES,
)
ARCHIVE_TABLES = (
    "ledger_files",
    "quote_files",
    "quotes",
    "stock_splits",
    *MARKET_LOG_TABLES,
)

# Maps each report to the overview column that holds its row count per account.
REPORT_COUNTS = {
    "allocation_by_type": "allocated_types",
    "return_summary_by_type": "summarized_types",
    "correlation_pairs": "pairs",
    "holdings_summary": "holdings",
    "purchase_markers": "markers",
}


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: input and output paths, the report date, and optional account id and type filters.

    ``split_file`` is a manually maintained list of splits that overrides the ``stock_splits`` table.
    """

    input_dir: str
    output_dir: str
    as_of: date
    accounts: Sequence[str] | None = None
    account_type: str | None = None
    split_file: str | None = None

    def __post_init__(self) -> None:
        for name in ("input_dir", "output_dir"):
            if not getattr(self, name):
                raise ValueError(f"The setting {name} is missing.")
        if not isinstance(self.as_of, date) or isinstance(self.as_of, datetime):
            raise ValueError(f"The setting as_of must be a date, not {self.as_of!r}.")
        if self.accounts is not None and (
            isinstance(self.accounts, str) or not self.accounts
        ):
            raise ValueError(
                "The setting accounts must list account ids, or be None for all accounts."
            )

    @property
    def choice(self) -> tuple:
        """The account selection, normalized so that equivalent selections compare equal."""
        return self.accounts and sorted(set(self.accounts)), self.account_type


class Run:
    """A run's output tables, in a folder keyed by its settings and inputs. ``run[name]`` reads a table.

    A restart with the same inputs reuses completed tables and rebuilds the rest. Changing any input creates
    a new run. The ``folder/_SUCCESS`` marker is written last and signals to readers that the reports
    are complete and mutually consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: RunSettings,
        input_paths: Sequence[str],
        *input_rows: DataFrame,
    ):
        checksums = (
            run_concurrently(spark, *[partial(checksum, df) for df in input_rows])
            if input_rows
            else []
        )
        run_fingerprint = fingerprint(spark, input_paths, settings.choice, *checksums)
        self.spark = spark
        self.as_of = settings.as_of
        self.output_dir = settings.output_dir
        self.folder = f"{settings.output_dir}/runs/{self.as_of}-{run_fingerprint}"
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._tables[name]
            if name in self._tables
            else self.spark.read.parquet(f"{self.folder}/{name}")
        )

    def complete(self, run_pipeline: Callable[[], None]) -> Run:
        """Call ``run_pipeline`` and mark the run complete, unless it is already complete."""
        if not is_complete(self.spark, self.folder):
            run_pipeline()
            mark_complete(self.spark, self.folder)
        return self

    def store(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write the named tables concurrently, reusing any that are already complete."""

        def load_or_build(name: str) -> None:
            path = f"{self.folder}/{name}"
            done = is_complete(self.spark, path)
            self._tables[name] = (
                self.spark.read.parquet(path)
                if done
                else store_table(builders[name](), path)
            )
            log.info("%s %s", "Kept" if done else "Wrote", path)

        run_concurrently(
            self.spark, *[partial(load_or_build, name) for name in builders]
        )


def run_reports(spark: SparkSession, settings: RunSettings) -> Run:
    """Export the ledgers from broker responses, refresh their quotes from the charts, and write the reports.

    The reports depend only on the input tables, not on the output of earlier runs. They are built from Parquet,
    and the CSV files of the run's accounts and securities are updated to match.
    """
    tables = Tables(spark, settings.input_dir)
    output = settings.output_dir
    run, splits = _start(tables, REQUIRED_TABLES, settings)

    def decode_ledger() -> LedgerExport:
        export = LedgerExport(tables, output, settings.accounts, settings.account_type)
        run.store(ledger=lambda: export.ledger)
        return export

    def run_pipeline() -> None:
        if settings.accounts:
            export, responses = decode_ledger(), MarketResponses.decode(
                tables, get_ledger_securities(run["ledger"])
            )
        else:
            # A run over all accounts needs most market responses, so parse them without waiting for the ledger.
            export, responses = run_concurrently(
                spark, decode_ledger, lambda: MarketResponses.decode(tables)
            )
        quote_args = tables["quotes"], [tables.path("quotes")]
        write_ledgers = partial(export.write, run["ledger"])
        run_concurrently(
            spark,
            write_ledgers,
            lambda: _refresh_and_report(run, splits, responses, *quote_args),
        )

    # Repeat a completed run, reusing its tables, if another run has since written the CSV files.
    export_marker = f"{output}/_EXPORTED_BY"
    if (
        not is_complete(spark, run.folder)
        or read_text(spark, export_marker) != run.folder
    ):
        write_text(spark, export_marker, "")
        run_pipeline()
        write_text(spark, export_marker, run.folder)
        mark_complete(spark, run.folder)
    return run


def run_feed_reports(spark: SparkSession, settings: RunSettings) -> Run:
    """Write the reports from the broker feed and the stored quotes. No fetched history is required."""
    tables = Tables(spark, settings.input_dir)
    run, splits = _start(
        tables,
        (*FEED_TABLES, "account_payloads") if settings.account_type else FEED_TABLES,
        settings,
    )
    feed = filter_accounts(tables["raw_operations"], settings.accounts)
    if settings.account_type:
        feed = filter_accounts(
            feed,
            get_accounts_by_type(tables["account_payloads"], settings.account_type),
        )

    def run_pipeline() -> None:
        run.store(ledger=lambda: build_ledger_from_feed(feed, tables["instruments"]))
        _store_trades(run, splits)
        _write_reports(run, tables["quotes"])

    return run.complete(run_pipeline)


def run_folder_reports(
    spark: SparkSession,
    settings: RunSettings,
    quote_folder: str,
    market_dir: str | None = None,
    account_table: str | None = None,
) -> Run:
    """Write the reports from CSV files exported by ``run_reports`` or another tool.

    Here ``settings.input_dir`` contains one folder per account. Accounts can also be selected with ``account_table``,
    a Parquet table such as an export's ``exported_accounts``. Only the selected accounts' folders are listed and read.
    If ``market_dir``, a folder of collected quote site responses, is given, the ledger's securities are priced from
    their charts where available.
    """
    if settings.account_type:
        raise ValueError(
            "CSV ledgers don't state an account_type; choose the accounts by their folder names."
        )
    _require_existing_paths(
        spark, settings.input_dir, quote_folder, settings.split_file, account_table
    )
    if market := market_dir and Tables(spark, market_dir):
        market.require(MARKET_LOG_TABLES)
    splits = (
        read_split_list(spark, settings.split_file)
        if settings.split_file
        else splits_from_entries(spark, [])
    )
    accounts = settings.accounts
    if account_table:
        accounts = filter_accounts(spark.read.parquet(account_table), accounts)
    operations = scan_ledger_folder(spark, settings.input_dir, accounts).stored()
    if not market:
        isins = None if accounts is None else get_ledger_securities(operations.rows)
        return run_scan_reports(
            settings, operations, scan_quote_folder(spark, quote_folder, isins), splits
        )
    run = Run(
        spark,
        settings,
        [quote_folder, *map(market.path, MARKET_LOG_TABLES)],
        operations.lines,
        splits,
    )

    def run_pipeline() -> None:
        quotes = _store_scans(run, operations, scan_quote_folder(spark, quote_folder))
        responses = MarketResponses.decode(market, get_ledger_securities(run["ledger"]))
        _refresh_and_report(run, splits, responses, quotes, [quote_folder])

    return run.complete(run_pipeline)


def run_scan_reports(
    settings: RunSettings, operations: ScanResult, quotes: ScanResult, splits: DataFrame
) -> Run:
    """Write the reports from scanned files. The run is keyed by their line checksums and also stores ``quotes``."""
    operations, quotes = operations.stored(), quotes.stored()
    run = Run(splits.sparkSession, settings, [], operations.lines, quotes.lines, splits)

    def run_pipeline() -> None:
        prices = _store_scans(run, operations, quotes)
        run_concurrently(
            run.spark,
            lambda: run.store(quotes=lambda: prices),
            lambda: _store_trades(run, splits),
        )
        _write_reports(run, prices)

    return run.complete(run_pipeline)


def run_archive_reports(spark: SparkSession, settings: RunSettings) -> Run:
    """Like ``run_folder_reports``, for CSV files archived in the input tables. Also uses stored quotes and charts."""
    tables = Tables(spark, settings.input_dir)
    run, splits = _start(tables, ARCHIVE_TABLES, settings)

    def run_pipeline() -> None:
        operations = scan_ledger_files(tables["ledger_files"], settings.accounts)
        quotes = tables["quotes"].unionByName(
            _store_scans(run, operations, scan_quote_files(tables["quote_files"]))
        )
        responses = MarketResponses.decode(tables, get_ledger_securities(run["ledger"]))
        _refresh_and_report(
            run,
            splits,
            responses,
            quotes,
            [tables.path("quotes"), tables.path("quote_files")],
        )

    return run.complete(run_pipeline)


def validate_inputs(
    tables: Tables, required: Sequence[str], settings: RunSettings
) -> tuple[list[str], DataFrame]:
    """Return a run's input paths and splits, raising before anything is written if an input is missing."""
    spark = tables.spark
    split_files = _require_existing_paths(tables.spark, settings.split_file)
    get_checkpoint_folder(spark)
    required = [
        name for name in required if not (split_files and name == "stock_splits")
    ]
    tables.require(required)
    splits = (
        read_split_list(spark, *split_files) if split_files else tables["stock_splits"]
    )
    return [*map(tables.path, required), *split_files], splits


def _start(
    tables: Tables, required: Sequence[str], settings: RunSettings
) -> tuple[Run, DataFrame]:
    input_paths, splits = validate_inputs(tables, required, settings)
    return Run(tables.spark, settings, input_paths), splits


def _require_existing_paths(spark: SparkSession, *paths: str | None) -> list[str]:
    if missing := [path for path in paths if path and not exists(spark, path)]:
        raise ValueError(f"These inputs are missing: {', '.join(missing)}.")
    return list(dict.fromkeys(filter(None, paths)))


def _store_scans(run: Run, operations: ScanResult, quotes: ScanResult) -> DataFrame:
    """Store the scanned ledger and the rejected lines of both scans, and return the valid quotes."""
    read_ledger = partial(
        operations.set_rejects_aside, f"{run.folder}/rejected_ledger_lines"
    )
    read_quotes = partial(
        quotes.set_rejects_aside, f"{run.folder}/rejected_quote_lines"
    )
    return run_concurrently(
        run.spark, read_quotes, lambda: run.store(ledger=read_ledger)
    )[0]


def _refresh_and_report(
    run: Run,
    splits: DataFrame,
    answers: MarketResponses,
    quotes: DataFrame,
    quote_paths: Sequence[str],
) -> None:
    """Refresh ``quotes`` for the run's securities from their charts, writing the reports and store concurrently."""
    build_refresh = partial(
        QuoteRefresh, answers, get_ledger_securities(run["ledger"]), run.output_dir
    )
    refresh, _ = run_concurrently(
        run.spark, build_refresh, lambda: _store_trades(run, splits)
    )
    run_concurrently(
        run.spark,
        lambda: _write_reports(run, refresh.applied_to(quotes)),
        lambda: refresh.write(quotes, quote_paths, restore_skipped=True),
        lambda: run.store(refreshed_securities=lambda: refresh.refreshed),
    )


def _store_trades(run: Run, splits: DataFrame) -> None:
    run.store(trades=lambda: prepare_trades(run["ledger"], splits, run.as_of))


def _write_reports(run: Run, price_history: DataFrame) -> None:
    """Value the run's trades once, and write every report from that valuation."""
    run.store(
        daily_quotes=lambda: daily_quotes(price_history, run.as_of),
        out_of_range_positions=lambda: out_of_range_positions(run["trades"]),
    )
    # Prefilter untraded securities: no span needs their quotes, and packing quotes by month dominates pricing cost.
    traded_quotes = apply_bloom_filter(run["daily_quotes"], run["trades"], ["isin"])
    priced = price_spans(build_holding_spans(run["trades"], run.as_of), traded_quotes)
    run.store(
        valuation=lambda: value_days(repartition_by_key_and_month(priced, "account"))
    )
    valuation = run["valuation"]
    run.store(
        allocation_by_type=lambda: reports.allocation_by_type(
            reports.filter_snapshot_candidates(valuation)
        ),
        daily_return_by_type=lambda: reports.daily_return_by_type(valuation),
        holdings_summary=lambda: reports.holdings_summary(valuation),
        portfolio_return_curve=lambda: reports.portfolio_return_curve(valuation),
    )
    run.store(
        return_summary_by_type=lambda: reports.return_summary_by_type(
            run["daily_return_by_type"]
        ),
        correlation_pairs=lambda: reports.correlation_pairs(
            run["daily_return_by_type"]
        ),
        purchase_markers=lambda: reports.purchase_markers(
            run["trades"], valuation, run["portfolio_return_curve"]
        ),
    )


def build_run_overview(run: Run) -> DataFrame:
    """Return one row per account with its latest metrics, its row count in each report and its largest holding."""
    metrics = struct(
        col("date").alias("last_date"), "invested", "profit_money", "profit"
    )
    combined = (
        run["portfolio_return_curve"]
        .groupBy("account")
        .agg(max_by(metrics, "date").alias("latest"))
    )
    for name in REPORT_COUNTS:
        top_ticker = (
            when(col("position") == 1, col("ticker"))
            if name == "holdings_summary"
            else lit(None)
        )
        rows = run[name].select(
            "account",
            lit(name).alias("report"),
            top_ticker.cast("string").alias("top_ticker"),
        )
        combined = combined.unionByName(rows, allowMissingColumns=True)
    overview = combined.groupBy("account").agg(
        F.max("latest").alias("latest"),
        *[
            count_if(col("report") == name).alias(count_col)
            for name, count_col in REPORT_COUNTS.items()
        ],
        F.max("top_ticker").alias("top_ticker"),
    )
    return overview.select("account", "latest.*", *REPORT_COUNTS.values(), "top_ticker")


def build_refresh_overview(run: Run) -> DataFrame:
    """Count each account's securities that were ``refreshed`` from a chart and those that were ``skipped``."""
    holdings = run["ledger"].select("account", "isin").dropna().distinct()
    flagged = lookup_join(
        holdings,
        run["refreshed_securities"].withColumn("has_chart", lit(True)),
        ["isin"],
    )
    num_refreshed = count("has_chart")
    return flagged.groupBy("account").agg(
        num_refreshed.alias("refreshed"), (count("*") - num_refreshed).alias("skipped")
    )


def build_holdings_overview(run: Run, price_history: DataFrame) -> DataFrame:
    """Return the input row counts and the latest valuation for each account and security in a run's ledger."""
    metrics = ["quantity", "buy_price", "close_price", "asset_type", "profit_money"]
    holdings = (
        run["ledger"]
        .dropna(subset="isin")
        .groupBy(*HOLDING_KEY)
        .agg(count("*").alias("operations"))
    )
    quote_counts = price_history.groupBy("isin").agg(count("*").alias("quotes"))
    latest = max_by(
        struct(col("date").alias("last_date"), *metrics),
        struct("date", "figi", "instrument_type"),
    )
    valuation = (
        run["valuation"]
        .groupBy(*HOLDING_KEY)
        .agg(latest.alias("last"))
        .select(*HOLDING_KEY, "last.*")
    )
    return (
        lookup_join(holdings, quote_counts, ["isin"])
        .fillna({"quotes": 0})
        .join(valuation, list(HOLDING_KEY), "left")
    )
