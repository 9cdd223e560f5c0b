"""Queries over collected broker API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.plans.export import export_ledgers
from tallyfolio.settings import HISTORY_START
from tallyfolio.sources import broker
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.scratch import create_scratch_folder


def broker_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's account of each type from the latest parseable response."""
    return broker.parse_broker_accounts(Tables(spark, data_dir)["account_payloads"])


def cash_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest broker-reported cash balance per account and currency."""
    return broker.parse_cash_balances(Tables(spark, data_dir)["balance_payloads"])


def raw_operations_scan(
    spark: SparkSession, data_dir: str, *, date_from: date = HISTORY_START
) -> DataFrame:
    """Return the raw fetched operations since ``date_from``, for tracing a value to its source."""
    histories = broker.get_latest_histories(
        Tables(spark, data_dir)["operation_payloads"]
    )
    return (
        broker.extract_history_entries(histories, date_from)
        .withColumn("commission", col("commission.value"))
        .drop("dt")
    )


def payload_operations(
    spark: SparkSession, data_dir: str, *, date_from: date = HISTORY_START
) -> DataFrame:
    """Return operations from ``date_from`` up to each fetch time, with parsed timestamps, enums and amounts."""
    histories = broker.get_latest_histories(
        Tables(spark, data_dir)["operation_payloads"]
    )
    return broker.parse_history_operations(histories, date_from)


def unreadable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusable broker responses with the failure reason, so the collector can retry the requests."""
    return broker.get_failed_broker_responses(Tables(spark, data_dir))


def broker_ledger_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each fetched account's ledger and balances as CSV, and return the stored operations."""
    return export_ledgers(
        Tables(spark, data_dir), output or create_scratch_folder(spark, "export")
    )
