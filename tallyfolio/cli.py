"""Command-line interface for running reports, the nightly valuation, streaming jobs and individual queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import DataFrame

from tallyfolio.operators.drawing import return_charts
from tallyfolio.plans.book import Book, load_feed_ledger
from tallyfolio.plans.nightly import RollingValuation
from tallyfolio.plans.report_run import (
    Run,
    RunSettings,
    run_feed_reports,
    run_folder_reports,
    build_run_overview,
    run_reports,
)
from tallyfolio.plans.shared_store import run_in_store
from tallyfolio.queries.catalog import discover_queries
from tallyfolio.session import build_session
from tallyfolio.sources.split_list import read_split_list
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import store_table, write_text
from tallyfolio.streaming.jobs import STREAMED_TABLES, start_landing_stream
from tallyfolio.streaming.ledger import LedgerStream

# Report runners, keyed by the source they build the ledger from.
LEDGER_SOURCES = {"answers": run_reports, "feed": run_feed_reports}

# Reports printed for the selected accounts, mapped to their sort column within an account.
PRINTED_REPORTS = {
    "allocation_by_type": "asset_type",
    "return_summary_by_type": "asset_type",
    "correlation_pairs": "position",
    "holdings_summary": "position",
}

_SPLITS_HELP = "CSV, YAML or JSON file that lists the splits, used instead of the table"
_ACCOUNT_TYPE_HELP = "report only on each owner's account of this type, such as Savings"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. If a setting or input is missing, print an error and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input",
        required=True,
        help="folder of the input tables, or of the accounts' CSV folders",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows to print of each result",
    )

    run_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    run_parser.add_argument(
        "--output", required=True, help="folder of the stores and the runs"
    )
    run_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="reports end on the day before",
    )
    run_parser.add_argument(
        "--account",
        action="append",
        help="print and draw only this account; may be repeated",
    )
    run_parser.add_argument("--splits", help=_SPLITS_HELP)

    parser = argparse.ArgumentParser(
        prog="tallyfolio", description="Brokerage portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report_parser = subparsers.add_parser(
        "report",
        parents=[run_parser],
        help="go from the input tables to all stored reports",
    )
    report_parser.add_argument(
        "--source",
        choices=LEDGER_SOURCES,
        default="answers",
        help="where the ledger comes from",
    )
    report_parser.add_argument("--account-type", help=_ACCOUNT_TYPE_HELP)
    report_parser.set_defaults(command=_report)

    store_parser = subparsers.add_parser(
        "report-store",
        parents=[run_parser],
        help="update a lasting CSV store and report from it",
    )
    store_parser.add_argument("--account-type", help=_ACCOUNT_TYPE_HELP)
    store_parser.add_argument(
        "--collected-since",
        type=datetime.fromisoformat,
        help="ignore older searches and charts (UTC)",
    )
    store_parser.set_defaults(command=_report_store)

    csv_parser = subparsers.add_parser(
        "report-csv",
        parents=[run_parser],
        help="the same reports from folders of CSV files",
    )
    csv_parser.add_argument(
        "--quotes",
        required=True,
        help="folder of ISIN.csv price files, or of exported quotes",
    )
    csv_parser.add_argument(
        "--market",
        help="folder of collected searches, charts and pages to refresh the prices from",
    )
    csv_parser.add_argument(
        "--accounts-from",
        help="Parquet table of the accounts to read, such as out/exported_accounts",
    )
    csv_parser.set_defaults(command=_report_csv)

    nightly_parser = subparsers.add_parser(
        "nightly", help="append the days that the stored valuation lacks"
    )
    nightly_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    nightly_parser.add_argument(
        "--output", required=True, help="folder of the valuation and its state"
    )
    nightly_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="it ends on the day before",
    )
    nightly_parser.add_argument(
        "--ledger",
        help="output of the settled_ledger stream, read instead of the whole feed",
    )
    nightly_parser.add_argument("--splits", help=_SPLITS_HELP)
    nightly_parser.set_defaults(command=_nightly)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from the files that land in a folder"
    )
    stream_parser.add_argument("name", choices=STREAMED_TABLES)
    stream_parser.add_argument(
        "--input", required=True, help="folder of the input tables that aren't streamed"
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with the subfolders raw_operations and quotes",
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder of the job's tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without one the job stops once it has caught up",
    )
    stream_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="for alerts: holders are known up to this date",
    )
    stream_parser.set_defaults(command=_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run one query"
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--output",
        help="folder for the result and for any tables that the query stores",
    )
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="reports end on the day before"
    )
    query_parser.add_argument(
        "--stored", help="for reports: the valuation that position_valuation has stored"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _report(options: argparse.Namespace) -> None:
    _print_reports(
        LEDGER_SOURCES[options.source](
            build_session(), _build_run_settings(options, options.account_type)
        ),
        options,
    )


def _report_store(options: argparse.Namespace) -> None:
    run = run_in_store(
        build_session(),
        _build_run_settings(options, options.account_type),
        options.collected_since,
    )
    _print_reports(run.reports, options)


def _report_csv(options: argparse.Namespace) -> None:
    run = run_folder_reports(
        build_session(),
        _build_run_settings(options),
        options.quotes,
        options.market,
        options.accounts_from,
    )
    _print_reports(run, options)


def _build_run_settings(
    options: argparse.Namespace, account_type: str | None = None
) -> RunSettings:
    return RunSettings(
        options.input,
        options.output,
        options.as_of,
        options.account,
        account_type,
        options.splits,
    )


def _print_reports(run: Run, options: argparse.Namespace) -> None:
    _print_table("overview", build_run_overview(run).orderBy("account"), options.show)
    if options.account:
        for name, sort_column in PRINTED_REPORTS.items():
            _print_table(name, run[name].orderBy("account", sort_column), options.show)
        # Safe to collect: there is only one chart per account given on the command line.
        for account, svg in return_charts(
            run["portfolio_return_curve"], run["purchase_markers"]
        ).collect():
            write_text(
                run.spark, f"{run.folder}/charts/{quote(account, safe='')}.svg", svg
            )
    print(f"The reports are in {run.folder}")


def _nightly(options: argparse.Namespace) -> None:
    tables = Tables(build_session(), options.input)
    tables.require(
        ["instruments", "quotes", *([] if options.splits else ["stock_splits"])]
    )
    splits = (
        read_split_list(tables.spark, options.splits)
        if options.splits
        else tables["stock_splits"]
    )
    market_data = {
        "stock_splits": splits,
        "quotes": tables["quotes"],
        "instruments": tables["instruments"],
    }
    valuation = RollingValuation(tables.spark, options.output)
    if options.ledger:
        ledger_table = LedgerStream(options.ledger, tables["instruments"]).table
        if ledger_table.next_version() == 0:
            raise ValueError(f"There is no streamed ledger in {options.ledger}.")
        valuation.follow(ledger_table, market_data, options.as_of)
    else:
        tables.require(["raw_operations"])
        book = Book(load_feed_ledger(tables), market_data, options.as_of)
        valuation.roll_to(book.trades, book.quotes, options.as_of)


def _stream(options: argparse.Namespace) -> None:
    tables = Tables(build_session(), options.input)
    streaming_query = start_landing_stream(
        options.name,
        options.output,
        tables,
        options.landing,
        options.interval,
        options.as_of,
    )
    streaming_query.awaitTermination()


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.as_of and "as_of" not in query_params:
        raise ValueError(f"{options.name} has no report date.")
    if options.stored and "stored" not in query_params:
        raise ValueError(f"{options.name} can't start from a stored valuation.")
    settings = {
        "as_of": options.as_of,
        "output": options.output,
        "stored": options.stored,
    }
    query_kwargs = {
        name: value
        for name, value in settings.items()
        if name in query_params and value
    }
    result = query(build_session(), options.input, **query_kwargs)
    if options.output:
        result = store_table(result, f"{options.output}/results/{options.name}")
    _print_table(options.name, result, options.show)


def _list(_options: argparse.Namespace) -> None:
    for module, queries in groupby(discover_queries().values(), inspect.getmodule):
        print(f"\n{inspect.getdoc(module).splitlines()[0]}")
        for query in queries:
            print(f"  {query.__name__}: {inspect.getdoc(query).splitlines()[0]}")


def _print_table(title: str, df: DataFrame, num_rows: int) -> None:
    print(title)
    df.show(num_rows, truncate=False)
