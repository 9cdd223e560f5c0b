"""Portfolio reports, available individually or as a full persisted run.

Where a report accepts ``stored``, pass the path of a stored valuation to read it instead of recomputing it from the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tallyfolio.operators import drawing, quotes, reports, valuation
from tallyfolio.plans.book import Book
from tallyfolio.plans.report_run import RunSettings, build_run_overview, run_reports
from tallyfolio.plans.stored_valuation import StoredValuation
from tallyfolio.settings import AS_OF
from tallyfolio.sources.broker import get_accounts_by_type
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.scratch import materialize, create_scratch_folder


def portfolio_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    accounts: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all reports from the collected responses in one restartable run and return a summary row per account."""
    settings = RunSettings(
        data_dir, output or create_scratch_folder(spark, "run"), as_of, accounts
    )
    return build_run_overview(run_reports(spark, settings))


def latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Return each account's position valuations on its last day with holdings."""
    return reports.get_latest_snapshot(
        _load_closing_valuation(spark, data_dir, as_of, stored)
    )


def allocation_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Compute each asset type's share of an account's invested cash."""
    return reports.allocation_by_type(
        _load_closing_valuation(spark, data_dir, as_of, stored)
    )


def allocation_with_unquoted(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the allocation, also classifying bonds and unquoted stocks, which get no asset type from quotes."""
    book = Book.load(spark, data_dir, as_of)
    daily_quotes = quotes.replace_histories(
        book.quotes, quotes.derive_trade_implied_quotes(book.trades, book.quotes)
    )
    return reports.allocation_by_type(
        valuation.value_last_held_days(valuation.price_spans(book.spans, daily_quotes))
    )


def percent_rounding(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Return raw and rounded allocation shares, including the unclassified share, to explain totals other than 100."""
    return reports.compute_allocation_shares(
        _load_closing_valuation(spark, data_dir, as_of, stored)
    )


def daily_return_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Compute the cumulative return per account, asset type and day."""
    return _load_type_returns(spark, data_dir, as_of, stored).drop("month")


def return_summary_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Compute the minimum, maximum and latest return per account and asset type."""
    return reports.return_summary_by_type(
        daily_return_by_type(spark, data_dir, as_of=as_of, stored=stored)
    )


def return_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Pivot each account's daily returns to one column per asset type."""
    return reports.return_pivot(_load_type_returns(spark, data_dir, as_of, stored))


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Compute the full correlation matrix of asset type returns for each account."""
    return reports.correlation_matrix(
        _load_type_returns(spark, data_dir, as_of, stored)
    )


def correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Rank each account's asset type pairs by return correlation, highest first."""
    return reports.correlation_pairs(_load_type_returns(spark, data_dir, as_of, stored))


def active_ticker_history(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the full daily valuation history of the tickers in each account's latest snapshot."""
    book = Book.load(spark, data_dir, as_of)
    snapshot = reports.get_latest_snapshot(
        book.spans.withColumnRenamed("last_day", "date")
    )
    return valuation.value_days(
        reports.active_ticker_history(book.spans, snapshot, book.quotes)
    )


def holding_span_days(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the days from first to last holding date, and the days actually held, per account and ticker."""
    return reports.count_holding_days(Book.load(spark, data_dir, as_of).spans)


def holdings_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Summarize the cost and performance of each account's holdings, ranked largest first."""
    if stored:
        return reports.holdings_summary(StoredValuation(spark, stored).read(as_of))
    return Book.load(spark, data_dir, as_of).holdings_summary


def report_order(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Union the two ranked reports and sort them for display: holdings by cost, asset type pairs by correlation."""
    if stored:
        holdings = holdings_summary(spark, data_dir, as_of=as_of, stored=stored)
        pairs = correlation_pairs(spark, data_dir, as_of=as_of, stored=stored)
    else:
        book = replace(Book.load(spark, data_dir, as_of), stores_spans=True)
        holdings = book.holdings_summary
        pairs = reports.correlation_pairs(book.type_returns_by_month)
    holdings = holdings.select(
        "account",
        lit("holdings"),
        "position",
        "ticker",
        col("buy_price").cast("double"),
    )
    pairs = pairs.select(
        "account",
        lit("correlations"),
        "position",
        concat_ws(" / ", "type_1", "type_2"),
        "correlation",
    )
    report_rows = holdings.union(pairs).toDF(
        "account", "report", "position", "subject", "figure"
    )
    return report_rows.orderBy("account", "report", "position")


def chosen_account_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    account_type: str = "Savings",
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the holdings of each owner's ``account_type`` account. Other accounts are not valued."""
    accounts = materialize(
        get_accounts_by_type(Tables(spark, data_dir)["account_payloads"], account_type),
        "chosen",
    )
    holdings = Book.load(spark, data_dir, as_of, accounts=accounts).holdings_summary
    return accounts.join(holdings, "account").select("owner", *holdings.columns)


def portfolio_return_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    stored: str | None = None,
) -> DataFrame:
    """Compute each account's total return for every day with holdings, as plotted in its return chart."""
    if stored:
        return reports.portfolio_return_curve(
            StoredValuation(spark, stored).read(as_of)
        )
    return Book.load(spark, data_dir, as_of).return_curve


def held_purchases(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return purchases of securities that appear in the account's valuation."""
    book = Book.load(spark, data_dir, as_of)
    return reports.filter_held_purchases(book.trades, book.spans)


def daily_purchases(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Sum each account's daily spend on securities that appear in its valuation."""
    return reports.aggregate_daily_purchases(
        held_purchases(spark, data_dir, as_of=as_of)
    )


def purchase_markers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build purchase date markers for each account's return chart, sized by the share of the portfolio bought."""
    book = Book.load(spark, data_dir, as_of)
    return reports.build_purchase_markers_from_trades(book.trades, book.quotes, as_of)


def return_charts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Render each account's return curve and purchase markers as an SVG image."""
    book = replace(Book.load(spark, data_dir, as_of), stores_trades=True)
    curve = materialize(book.return_curve, "curve")
    return drawing.return_charts(
        curve, reports.purchase_markers(book.trades, book.spans, curve)
    )


def _load_type_returns(
    spark: SparkSession, data_dir: str, as_of: date, stored: str | None
) -> DataFrame:
    if stored:
        return reports.daily_return_by_type(StoredValuation(spark, stored).read(as_of))
    return Book.load(spark, data_dir, as_of).type_returns_by_month


def _load_closing_valuation(
    spark: SparkSession, data_dir: str, as_of: date, stored: str | None
) -> DataFrame:
    return (
        StoredValuation(spark, stored).read(as_of)
        if stored
        else Book.load(spark, data_dir, as_of).closing_valuation
    )
