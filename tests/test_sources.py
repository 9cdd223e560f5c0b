"""Tests for parsing API responses and files. The failed responses and malformed records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, when

from tallyfolio.queries import files
from tallyfolio.sources import broker, catalogues, checks
from tallyfolio.sources.tables import Tables
from tests.builders import (
    answer,
    make_delivery,
    make_df,
    values,
    write_files,
    write_tables,
)


def test_uses_latest_parseable_response_even_if_empty(spark):
    def make_balance_payload(*amounts):
        return {
            "payload": {
                "currencies": [
                    {"currency": "RUB", "balance": amount} for amount in amounts
                ]
            }
        }

    responses = [
        answer(make_balance_payload(1), "2024-07-01", account="a"),
        answer(make_balance_payload("2.5", "n/a"), "2024-07-01", account="a"),
        answer('{"payload": {"currencies": [{"balance": 3}', "2024-07-02", account="a"),
        answer(make_balance_payload(), "2024-07-02", account="emptied"),
        answer(make_balance_payload(4), "2024-07-01", account="emptied"),
    ]
    balances_df = broker.parse_cash_balances(
        make_df(spark, "balance_payloads", responses)
    )
    assert values(balances_df, "account", "position", "currency", "balance") == [
        ("a", 1, "rub", 2.5),
        ("a", 2, "rub", None),
    ]


def test_history_keeps_operations_between_start_date_and_fetch_time(spark):
    times = [
        "2024-07-02T00:00:01",
        "2024-07-02T00:00:00.9+03:00",
        "soon",
        "2020-01-01T00:00:00",
        "2019-12-31T23:59:59",
    ]
    body = {"payload": {"operations": [None, *[{"date": time} for time in times]]}}
    histories_df = broker.get_latest_histories(
        make_df(spark, "operation_payloads", [answer(body, "2024-07-02", account="a")])
    )
    assert values(
        broker.parse_history_operations(histories_df, date(2020, 1, 1)), "position"
    ) == [3, 5]


def test_resolves_only_exact_matches_in_catalogue_order(spark):
    totals = {
        ("A", "etf"): 2,
        ("A", "stock"): 1,
        ("A", "fund"): 1,
        ("B", "stock"): 0,
        ("C", "bond"): 1,
        ("C", "etf"): 1.0,
    }
    responses = [
        answer({"total": total, "currentResults": [{}]}, isin=isin, kind=kind)
        for (isin, kind), total in totals.items()
    ]
    resolved_df = catalogues.resolve_instruments(
        catalogues.extract_search_hits(make_df(spark, "searches", responses))
    )
    assert values(resolved_df, "isin", "kind", "matches", "url") == [
        ("A", "stock", 2, None),
        ("C", "bond", 1, None),
    ]


def test_quote_folder_scan_parses_csv_files_and_rejects_malformed_records(
    spark, tmp_path
):
    contents = {
        "A+1 %.csv": 'close_price,dt,geography\r\n1,2021-03-01,"a,\nb"\r\n2,soon,\r\n',
        "B.csv": "dt,close_price\n2021-03-01 10:00:00,3\n2021-03-01 09:00:00,4\n",
        "C.txt": "dt,close_price\n2021-03-01,5\n",
        "D.csv": "",
    }
    quotes_df = files.quote_folder_scan(
        spark, "", folder=write_files(tmp_path / "in", contents), output=str(tmp_path)
    )
    assert values(quotes_df, "isin", "close_price", "geography") == [
        ("A+1 %", 1, "a,\nb"),
        ("B", 3, None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_quote_lines"))
    assert values(rejected_df, "file", "record_number", "record") == [
        ("A+1 %.csv", 2, "2,soon,")
    ]


def test_account_folder_scans_parse_ledgers_and_balances(spark, tmp_path):
    contents = {
        "007/operations.csv": "count,dt,id\n10.0,2021-03-01 10:00:00,01\n1,2021-03-01,02\n",
        "007/currencies.csv": "currency,balance\nrub,1.5\n",
    }
    folder = write_files(tmp_path / "in", contents)
    ledger_df = files.ledger_folder_scan(spark, "", folder=folder, output=str(tmp_path))
    assert values(ledger_df, "account", "id", "dt", "count", "isin") == [
        ("007", "01", datetime(2021, 3, 1, 10), 10, None)
    ]
    assert spark.read.parquet(str(tmp_path / "rejected_ledger_lines")).count() == 1
    assert values(
        files.balance_folder_scan(spark, "", folder=folder), "account", "balance"
    ) == [("007", Decimal("1.5"))]


def test_error_lists_missing_tables_and_columns(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path, quotes=[]))
    spark.createDataFrame([("F", "T")], "figi string, ticker string").write.parquet(
        tables.path("instruments")
    )
    with pytest.raises(
        ValueError, match="charts is missing; instruments has no column isin"
    ):
        tables.require(["quotes", "charts", "instruments"])


def test_input_checks_allow_exact_duplicates_and_flag_conflicts(spark):
    duplicates = [make_delivery("1", "2024-06-03")] * 3
    conflicts = [
        make_delivery("2", "2024-06-03", quantity=None),
        make_delivery("2", "2024-06-03", quantity_executed=None),
    ]
    feed_df = make_df(
        spark,
        "raw_operations",
        [*duplicates, *conflicts, make_delivery("3", "2024-06-03", account=None)],
    )
    assert checks.check_table("raw_operations", feed_df).collect() == [
        ("raw_operations", 6, 1, 1)
    ]


def test_duplicate_instrument_fails_input_checks(spark):
    instruments_df = make_df(
        spark, "instruments", [dict(figi="F"), dict(figi="F"), dict(figi="G")]
    )
    assert checks.check_table("instruments", instruments_df).collect() == [
        ("instruments", 3, 0, 1)
    ]


def test_small_oversized_and_duplicate_key_responses_parse_identically(spark):
    entry = '{"id": "1", "date": "2024-06-03T10:00:00", "payment": 123456789012345.123456, "commission": 5}'
    payload_suffix = lit(
        f'", "payload": {{"operations": [7, {json.dumps(entry)}, [], {entry}]}}}}'
    )
    padding = when(
        col("id") == 1, repeat(col("id").cast("string"), 129 << 20)
    ).otherwise("")
    duplicate_key = when(col("id") == 2, '", "note": "').otherwise("")
    responses_df = spark.range(3, numPartitions=1).select(
        col("id").alias("fetch_id"),
        col("id").cast("string").alias("account"),
        lit("2024-07-01").cast("timestamp_ntz").alias("fetched_at"),
        concat(lit('{"note": "'), padding, duplicate_key, payload_suffix).alias("body"),
    )
    operations_df = broker.parse_history_operations(
        broker.get_latest_histories(responses_df)
    )
    expected_values = (4, Decimal("123456789012345.123456"), None)
    assert values(operations_df, "account", "position", "payment", "commission") == [
        (name, *expected_values) for name in "012"
    ]
