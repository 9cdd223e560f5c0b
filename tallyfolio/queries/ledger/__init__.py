"""Queries for each step of transforming the broker feed into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfolio.functions.dates import to_calendar_date
from tallyfolio.operators import instruments, ledger
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.plans.book import load_feed_ledger
from tallyfolio.plans.refresh import resolve_securities
from tallyfolio.settings import LEDGER_CURRENCY
from tallyfolio.sources.broker import get_accounts_by_type
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import store_table
from tallyfolio.storage.scratch import create_scratch_folder


def operation_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's date string with its parsed local timestamp and date, or nulls if it is invalid."""
    parsed = ledger.with_operation_time(Tables(spark, data_dir)["raw_operations"])
    return parsed.select(
        "account",
        "id",
        "received_at",
        col("date").alias("date_text"),
        "dt",
        to_calendar_date("dt").alias("date"),
    )


def unwrap_operation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed record's enum values and extract its commission amount."""
    normalized = ledger.normalize_feed_fields(Tables(spark, data_dir)["raw_operations"])
    return normalized.select(
        "account", "id", "received_at", *ledger.ENUM_COLUMNS, "commission"
    )


def settled_operations(
    spark: SparkSession, data_dir: str, *, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Return operations whose latest state qualifies for the ledger, keeping the broker's column names."""
    return ledger.filter_settled_operations(
        _load_current_operations(spark, data_dir), currency
    )


def normalize_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every operation, settled or not, using the ledger's column names."""
    return ledger.normalize_operations(_load_current_operations(spark, data_dir))


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each operation's ticker and ISIN, returning nulls if its FIGI is not in the broker's instruments."""
    enriched = ledger.with_instruments(
        _load_current_operations(spark, data_dir),
        Tables(spark, data_dir)["instruments"],
    )
    return enriched.select("account", "id", "figi", "ticker", "isin")


def settled_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = LEDGER_CURRENCY,
    output: str | None = None,
) -> DataFrame:
    """Write and return the ledger of settled instrument operations, sorted chronologically within each account."""
    sorted_ledger = ledger.sort_chronologically(
        load_feed_ledger(Tables(spark, data_dir), currency)
    )
    return store_table(
        sorted_ledger, f"{output or create_scratch_folder(spark, 'ledger')}/ledger"
    )


def operation_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = LEDGER_CURRENCY,
    output: str | None = None,
) -> DataFrame:
    """Write and return a quarantine table of operations excluded from the ledger, with their rejection reasons."""
    rejected = ledger.rejected_operations(
        _load_current_operations(spark, data_dir), currency
    )
    return store_table(
        rejected,
        f"{output or create_scratch_folder(spark, 'quarantine')}/rejected_operations",
    )


def select_account(
    spark: SparkSession, data_dir: str, *, account_type: str = "Main"
) -> DataFrame:
    """Return the ledger filtered to accounts of ``account_type``."""
    tables = Tables(spark, data_dir)
    return load_feed_ledger(
        tables, accounts=get_accounts_by_type(tables["account_payloads"], account_type)
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger row a chronological row number (``position``) within its account, breaking ties by id."""
    operations = load_feed_ledger(Tables(spark, data_dir)).select("account", "id", "dt")
    numbered = OrderedScan.of(operations, ["account"], ["dt", "id"]).running_totals(
        position=lit(1)
    )
    return numbered.rows.select("account", "position", "id", "dt")


def distinct_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's distinct FIGIs and ISINs with operation counts, for the collectors to look up."""
    return instruments.get_distinct_instruments(
        load_feed_ledger(Tables(spark, data_dir))
    )


def unresolved_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger securities with no catalogue match, along with the affected operations and accounts."""
    tables = Tables(spark, data_dir)
    return instruments.find_unresolved_instruments(
        load_feed_ledger(tables), resolve_securities(tables), tables["searches"]
    )


def instrument_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group FIGIs linked by shared ISINs or tickers; reports may conflate instruments within a group."""
    return instruments.group_linked_instruments(Tables(spark, data_dir)["instruments"])


def _load_current_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current_operations(Tables(spark, data_dir)["raw_operations"])
