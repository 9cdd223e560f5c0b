"""Reruns against an existing output directory: which data is preserved, overwritten and read."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from threading import Barrier

import pytest

from tallyfolio import cli
from tallyfolio.plans.report_run import RunSettings, run_reports
from tallyfolio.plans.shared_store import get_latest_prices_by_run, run_in_store
from tallyfolio.queries import files
from tallyfolio.settings import AS_OF
from tallyfolio.storage.csv_store import ledger_store
from tests.builders import answer, make_delivery, values, write_files, write_tables
from tests.compare import files_listed

JUNE_3_MS = 1_717_372_800_000
HOLDINGS = {"Main": "ABC", "Savings": "AD"}


def make_responses(
    account_names=HOLDINGS,
    charts: dict[str, int] | None = None,
    fetched_at: str = "2024-07-02",
) -> dict:
    """Build API responses for an account list (each ID equals its type) and a single-price chart per ISIN."""
    accounts = [
        {"broker_account_type": name, "broker_account_id": name}
        for name in account_names
    ]
    match, charts = {"total": 1, "currentResults": [{}]}, charts or {}
    return dict(
        account_payloads=[answer({"payload": {"accounts": accounts}}, owner="o")],
        searches=[answer(match, fetched_at, isin=isin, kind="etf") for isin in charts],
        charts=[
            answer([{"data": [[JUNE_3_MS, price]]}], fetched_at, isin=isin)
            for isin, price in charts.items()
        ],
    )


def write_inputs(folder: Path, bought: dict[str, str] = HOLDINGS, **answers) -> str:
    """Write input tables with all purchases on 3 June, when every security except D has a stored price of 100."""
    histories = {
        name: [make_delivery(isin, "", figi=isin) for isin in isins]
        for name, isins in bought.items()
    }
    return write_tables(
        folder,
        operation_payloads=[
            answer({"payload": {"operations": ops}}, account=name)
            for name, ops in histories.items()
        ],
        instruments=[dict(figi=isin, ticker=isin, isin=isin) for isin in "ABCD"],
        quotes=[dict(isin=isin, dt="2024-06-03", close_price=100) for isin in "ABC"],
        **dict.fromkeys(["balance_payloads", "stock_splits", "instrument_pages"], ()),
        **answers,
    )


def test_round_trip_excludes_unlisted_accounts_and_unmatched_charts(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", **make_responses(charts=dict(A=110, B=120, D=130))
    )
    output = str(tmp_path / "out")
    run_reports(spark, RunSettings(data_dir, output, AS_OF))
    write_tables(tmp_path / "in", **make_responses(["Savings"], charts=dict(B=121)))
    rerun_df = files.export_round_trip(spark, data_dir, output=output)
    expected_rows = [("Savings", "A", 1, 100), ("Savings", "D", 0, None)]
    assert values(rerun_df, "account", "isin", "quotes", "close_price") == expected_rows
    assert "Main" in values(
        ledger_store(spark, f"{output}/operations").read(), "account"
    )


def test_rerun_rewrites_exports_overwritten_by_another_run(spark, tmp_path):
    first_dir, second_dir = (
        write_inputs(tmp_path / isin, {"Main": isin}, **make_responses())
        for isin in "AB"
    )
    for data_dir in (first_dir, second_dir, first_dir):
        run_reports(spark, RunSettings(data_dir, str(tmp_path / "out"), AS_OF))
    assert values(
        ledger_store(spark, str(tmp_path / "out/operations")).read(), "isin"
    ) == ["A"]


def test_prices_persist_across_runs_and_only_selected_partitions_are_read(
    spark, tmp_path, monkeypatch
):
    old = make_responses(charts=dict(A=110, B=120, D=130))
    new = make_responses(charts=dict(B=121, D=131), fetched_at="2024-07-05")
    data_dir = write_inputs(tmp_path / "in", **old)
    store = tmp_path / "store"
    first_run = run_in_store(spark, RunSettings(data_dir, str(store), AS_OF))
    unchanged_files = set(store.glob("quotes/isin=[ACD]/*"))

    write_tables(tmp_path / "in", **{name: old[name] + new[name] for name in old})
    run_settings = RunSettings(data_dir, str(store), AS_OF, account_type="Main")
    with files_listed(monkeypatch) as listed_paths:
        second_run = run_in_store(
            spark, run_settings, collected_since=datetime(2024, 7, 5)
        )
    assert {Path(path).parent.name for path in listed_paths} == {
        "account=Main",
        "isin=A",
        "isin=B",
        "isin=C",
    }
    assert set(store.glob("quotes/isin=[ACD]/*")) == unchanged_files

    rerun = run_in_store(spark, run_settings, collected_since=datetime(2024, 7, 5))
    assert (rerun.name, rerun.reports.folder) == (
        second_run.name,
        second_run.reports.folder,
    )
    actual = values(
        get_latest_prices_by_run(first_run, rerun),
        "account",
        "isin",
        "close_price",
        "price_run",
    )
    assert actual == [
        ("Main", "A", 110, 1),
        ("Main", "B", 121, 2),
        ("Main", "C", 100, 0),
    ]


def test_store_reports_use_external_ledger_and_manually_corrected_prices(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path / "in", **make_responses())
    store = tmp_path / "store"
    header = "dt,operation_type,instrument_type,figi,ticker,isin,count,total_price"
    write_files(
        store,
        {
            "operations/guest/operations.csv": f"{header}\n2024-06-03 10:00:00,buy,etf,C,C,C,1,-50\n"
        },
    )
    cli_args = ["--input", data_dir, "--output", str(store), "--as-of", str(AS_OF)]
    cli.main(["report-store", "--account", "guest", *cli_args])
    (summary_path,) = store.glob("runs/*/holdings_summary")
    assert values(spark.read.parquet(str(summary_path)), "account", "last_profit") == [
        ("guest", 100)
    ]

    (price_file,) = store.glob("quotes/isin=C/*.csv")
    price_file.write_text(price_file.read_text().replace("100.000000", "75"))
    corrected = run_in_store(
        spark, RunSettings(data_dir, str(store), AS_OF, ["guest"])
    ).reports
    assert values(corrected["holdings_summary"], "account", "last_profit") == [
        ("guest", 50)
    ]


def test_new_store_writes_prices_and_parses_ledgers_concurrently(
    spark, tmp_path, monkeypatch
):
    both_started = Barrier(2, timeout=120)

    def wait_then_raise(*args):
        both_started.wait()
        raise InterruptedError

    monkeypatch.setattr("tallyfolio.plans.shared_store.LedgerExport", wait_then_raise)
    monkeypatch.setattr(
        "tallyfolio.plans.shared_store.PriceFiles.start", wait_then_raise
    )
    with pytest.raises(InterruptedError):
        run_in_store(
            spark,
            RunSettings(
                write_inputs(tmp_path / "in", **make_responses()),
                str(tmp_path / "store"),
                AS_OF,
            ),
        )
