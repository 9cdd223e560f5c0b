"""Reconciliation and data quality queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators import activity, income, reconciliation
from tallyfolio.operators.cash import done, prepare_security_trades
from tallyfolio.operators.ledger import current_operations
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF, CURRENCIES
from tallyfolio.sources.broker import parse_cash_balances
from tallyfolio.sources.checks import check_inputs
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.scratch import materialize


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and ambiguous keys per input table. All jobs assume there are none."""
    return check_inputs(Tables(spark, data_dir))


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days each month's operations took to reach their last state, showing when the month became final."""
    return activity.compute_feed_latency(Tables(spark, data_dir)["raw_operations"])


def fill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed trades whose exchange fills don't sum to the booked quantity or payment."""
    return reconciliation.reconcile_fills(Tables(spark, data_dir)["raw_operations"])


def commission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the commissions charged to an account differ from those recorded on its trades."""
    return reconciliation.reconcile_commissions(
        current_operations(Tables(spark, data_dir)["raw_operations"])
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's reported rouble balance with the sum of its payments."""
    tables = Tables(spark, data_dir)
    operations = current_operations(tables["raw_operations"])
    return reconciliation.reconcile_cash(
        operations, parse_cash_balances(tables["balance_payloads"])
    )


def income_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find dividends and coupons that are missing, unearned, or paid at a different rate than to other holders."""
    book = Book.load(spark, data_dir, as_of)
    return reconciliation.reconcile_income(book.ledger, book.spans, as_of)


def announced_income_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find dividends and coupons that weren't paid as expected from issuer announcements and quantities held."""
    tables = Tables(spark, data_dir)
    instruments = tables["instruments"]
    splits = tables["stock_splits"]
    operations = materialize(
        done(current_operations(tables["raw_operations"])).dropna(subset="figi"),
        "operations",
    )
    return income.reconcile_with_announcements(
        income.aggregate_income_payments(operations, instruments, as_of),
        income.get_effective_announcements(
            tables["income_announcements"], splits, as_of
        ),
        prepare_security_trades(operations, instruments, splits, CURRENCIES, as_of),
        as_of,
    )


def trade_price_vs_close(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare each trade's price to the latest close within the preceding week."""
    book = Book.load(spark, data_dir, as_of)
    return reconciliation.compare_trade_price_to_close(book.trades, book.quotes)


def missing_split_suspects(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find securities and months where trade prices diverge from quotes, suggesting a missing or duplicate split."""
    book = Book.load(spark, data_dir, as_of)
    return reconciliation.missing_split_suspects(book.trades, book.quotes)


def valuation_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down each day's valuation by fresh, forward-filled, stale and missing prices."""
    book = Book.load(spark, data_dir, as_of)
    return reconciliation.compute_valuation_coverage(book.spans, book.quotes)
