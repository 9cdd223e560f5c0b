"""Tests for table maintenance jobs: idempotent reruns, failure recovery and incremental updates."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyfolio import cli, schemas
from tallyfolio.operators.ledger import build_ledger, current_operations
from tallyfolio.plans import merges, nightly, report_run
from tallyfolio.plans.book import Book
from tallyfolio.plans.export import export_ledgers
from tallyfolio.plans.nightly import RollingValuation
from tallyfolio.plans.report_run import (
    RunSettings,
    run_feed_reports,
    run_folder_reports,
    build_run_overview,
    run_reports,
)
from tallyfolio.queries import (
    files,
    ledger,
    maintenance,
    market,
    reports,
    trades,
    valuation,
)
from tallyfolio.settings import AS_OF
from tallyfolio.sources.split_list import write_split_list
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.csv_store import balance_store, ledger_store
from tallyfolio.storage.scratch import materialize
from tallyfolio.streaming.inputs import replay
from tallyfolio.streaming.ledger import LedgerStream
from tests.builders import (
    answer,
    make_book,
    make_delivery,
    make_df,
    march_date,
    quote,
    trade,
    values,
    write_files,
    write_tables,
)
from tests.compare import assert_same_rows, get_executed_plan, expected


def list_part_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def make_broker_responses(
    spark, folder, ids_by_account: dict[str, list[str] | None]
) -> Tables:
    """Build broker responses from each account's operation IDs. ``None`` simulates a failed operations request."""
    accounts = [
        {"broker_account_type": name, "broker_account_id": name}
        for name in ids_by_account
    ]
    bodies = {
        name: (
            "Try later"
            if ids is None
            else {
                "payload": {"operations": [make_delivery(op_id, "") for op_id in ids]}
            }
        )
        for name, ids in ids_by_account.items()
    }
    balance_body = {
        "payload": {"currencies": [{"currency": folder.name, "balance": 1}]}
    }
    data_dir = write_tables(
        folder,
        account_payloads=[answer({"payload": {"accounts": accounts}}, owner="o")],
        operation_payloads=[
            answer(body, account=name) for name, body in bodies.items()
        ],
        balance_payloads=[
            answer(balance_body, account=name) for name in ids_by_account
        ],
        instruments=[],
    )
    return Tables(spark, data_dir)


def test_export_rerun_overwrites_only_accounts_with_valid_responses(spark, tmp_path):
    output = str(tmp_path / "out")
    export_ledgers(
        make_broker_responses(
            spark,
            tmp_path / "old",
            {"changed": ["1"], "emptied": ["2"], "failed": ["3"]},
        ),
        output,
    )
    new_tables = make_broker_responses(
        spark, tmp_path / "new", {"changed": ["4", "4"], "emptied": [], "failed": None}
    )
    assert values(export_ledgers(new_tables, output), "id") == ["4", "4"]
    assert values(ledger_store(spark, f"{output}/operations").read(), "id") == [
        "3",
        "4",
        "4",
    ]
    balances = balance_store(spark, f"{output}/balances").read()
    assert values(balances, "account", "currency") == [
        ("changed", "new"),
        ("emptied", "new"),
        ("failed", "old"),
    ]
    assert values(
        spark.read.parquet(f"{output}/unreadable_answers"), "request_key", "reason"
    ) == [("failed", "not_json")]


def test_export_filters_by_account_type(spark, tmp_path):
    tables = make_broker_responses(
        spark, tmp_path / "in", {"Main": ["1"], "Savings": ["2"]}
    )
    assert values(
        export_ledgers(tables, str(tmp_path / "out"), account_type="Savings"), "id"
    ) == ["2"]


def test_backlog_lists_required_requests_without_valid_responses(spark, tmp_path):
    tables = make_broker_responses(
        spark, tmp_path, {"answered": ["1"], "failing": None}
    )
    no_results = {"total": 0, "currentResults": []}
    one_result = {"total": 1, "currentResults": [{"id": 1}]}
    searches = {"etf": no_results, "stock": "Try later", "fund": one_result}
    write_tables(
        tmp_path,
        raw_operations=[
            make_delivery("1", "2024-06-03"),
            make_delivery("2", "2024-06-03", figi="unlisted"),
        ],
        instruments=[dict(figi="F", ticker="T", isin="I")],
        searches=[answer(body, isin="I", kind=kind) for kind, body in searches.items()],
        charts=[answer("Try later", isin="not in the ledger")],
        instrument_pages=[answer("<html>", isin="I")],
    )
    assert values(
        maintenance.collection_backlog(spark, tables.folder),
        "request",
        "request_key",
        "attempts",
    ) == [
        ("bond_search", "I", 0),
        ("chart", "I", 0),
        ("instrument", "unlisted", 0),
        ("operations", "failing", 1),
        ("stock_search", "I", 1),
    ]


def test_quote_refresh_is_idempotent_and_records_skipped_securities(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        stored_quotes = market.quote_history_refresh(
            spark, odd_dir, output=str(tmp_path)
        )
    assert_same_rows(stored_quotes, expected(odd_dir, "quote_history_refresh"))
    assert dict(
        values(
            spark.read.parquet(str(tmp_path / "skipped_securities")), "isin", "reason"
        )
    ) == {
        **dict.fromkeys(["I6", "I7", "i0"], "unresolved"),
        **{"I3": "bond", "I5": "no_eligible_venue", "Я 1": "no_chart"},
    }


def test_interrupted_run_resumes_and_produces_same_reports(
    spark, odd_dir, tmp_path, monkeypatch
):
    settings = RunSettings(odd_dir, str(tmp_path), AS_OF)
    store_table = report_run.store_table

    def interrupt_holdings_write(df, path):
        if path.endswith("holdings_summary"):
            store_table(df.limit(2), path)
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError
        return store_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report_run, "store_table", interrupt_holdings_write)
        run_reports(spark, settings)
    (run_dir,) = tmp_path.glob("runs/*")
    valuation_files = list_part_files(run_dir / "valuation")
    assert valuation_files and not (run_dir / "_SUCCESS").exists()

    assert_same_rows(
        build_run_overview(run_reports(spark, settings)),
        expected(odd_dir, "portfolio_report_run"),
    )
    assert (
        list_part_files(run_dir / "valuation") == valuation_files
        and (run_dir / "_SUCCESS").exists()
    )


def test_feed_run_reports_match_query_results(spark, odd_dir, tmp_path):
    run = run_feed_reports(spark, RunSettings(odd_dir, str(tmp_path), AS_OF))
    for name in (*report_run.REPORT_COUNTS, "portfolio_return_curve"):
        assert_same_rows(run[name], expected(odd_dir, name))


def test_cli_feed_report_filters_by_account_type(spark, odd_dir, tmp_path):
    common_args = ["--input", odd_dir, "--output", str(tmp_path), "--as-of", str(AS_OF)]
    assert (
        cli.main(
            ["report", "--source", "feed", "--account-type", "Savings", *common_args]
        )
        == 0
    )
    (summary_path,) = tmp_path.glob("runs/*/holdings_summary")
    expected_df = (
        spark.createDataFrame(expected(odd_dir, "chosen_account_holdings"))
        .drop("owner")
        .distinct()
    )
    assert_same_rows(spark.read.parquet(str(summary_path)), expected_df)


def test_csv_folder_reports_reflect_updated_split_list(spark, tmp_path):
    header = "id,dt,operation_type,instrument_type,figi,ticker,isin,count,total_price"
    contents = {
        "ledgers/Main/operations.csv": f"{header}\n1,2021-03-01 10:00:00,buy,etf,F,T,I,1.0,-1000\n",
        "quotes/I.csv": "dt,close_price\n2021-03-01,110\nsoon,1\n",
    }
    write_files(tmp_path, contents)
    split_file = str(tmp_path / "splits.yaml")
    settings = RunSettings(
        str(tmp_path / "ledgers"),
        str(tmp_path / "out"),
        date(2021, 3, 9),
        split_file=split_file,
    )
    for ratio, profit in ((10, 10), (20, 120)):
        (tmp_path / "splits.yaml").write_text(
            f"stock_splits:\n  - {{isin: I, date: 2021-03-02, ratio: {ratio}}}\n"
        )
        run = run_folder_reports(spark, settings, str(tmp_path / "quotes"))
        assert values(run["holdings_summary"], "account", "cnt", "last_profit") == [
            ("Main", ratio, profit)
        ]
    assert values(
        spark.read.parquet(f"{run.folder}/rejected_quote_lines"), "record"
    ) == ["soon,1"]


def test_reports_match_after_csv_export_round_trip(spark, odd_dir, tmp_path):
    export_dir = str(tmp_path / "first")
    split_file = str(tmp_path / "splits.csv")
    write_split_list(Tables(spark, odd_dir)["stock_splits"], split_file)
    first_run = run_reports(spark, RunSettings(odd_dir, export_dir, AS_OF))
    settings = RunSettings(
        export_dir, str(tmp_path / "second"), AS_OF, split_file=split_file
    )
    second_run = run_folder_reports(spark, settings, f"{export_dir}/quotes")
    for name in (
        "ledger",
        "daily_quotes",
        *report_run.REPORT_COUNTS,
        "portfolio_return_curve",
    ):
        assert_same_rows(second_run[name], first_run[name])
    assert_same_rows(
        files.ledger_folder_scan(spark, odd_dir, folder=f"{export_dir}/operations"),
        first_run["ledger"],
    )
    assert not files.balance_folder_scan(spark, odd_dir, folder=export_dir).isEmpty()


def test_csv_ledger_is_priced_from_collected_charts(spark, tmp_path):
    header = "id,dt,operation_type,instrument_type,figi,ticker,isin,count,total_price"
    contents = {
        "ledgers/Main/operations.csv": f"{header}\n1,2021-03-01 10:00:00,buy,etf,F,T,I,1,-100\n",
        "quotes/I.csv": "dt,close_price\n2021-03-02,110\n",
    }
    write_files(tmp_path, contents)
    market_dir = write_tables(
        tmp_path / "market",
        searches=[answer({"total": 1, "currentResults": [{}]}, isin="I", kind="etf")],
        charts=[answer([{"data": [[1_614_556_800_000, 150]]}], isin="I")],
        instrument_pages=[],
    )
    settings = RunSettings(
        str(tmp_path / "ledgers"), str(tmp_path / "out"), march_date(9)
    )
    run = run_folder_reports(spark, settings, str(tmp_path / "quotes"), market_dir)
    assert values(run["holdings_summary"], "last_profit") == [50]


def test_split_file_overrides_stock_splits_table(spark, tmp_path):
    instruments = [dict(figi="F", ticker="T", isin="I")]
    feed = [make_delivery("1", "2024-06-03")]
    data_dir = write_tables(
        tmp_path / "in", raw_operations=feed, instruments=instruments, quotes=[]
    )
    write_files(
        tmp_path,
        {
            "splits.json": '{"stock_splits": [{"isin": "I", "date": "2024-06-10", "ratio": 3}]}'
        },
    )
    common_args = [
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        str(AS_OF),
    ]
    cli.main(
        [
            "report",
            "--source",
            "feed",
            "--splits",
            str(tmp_path / "splits.json"),
            *common_args,
        ]
    )
    assert values(
        spark.read.parquet(str(next(tmp_path.glob("runs/*/holdings_summary")))), "cnt"
    ) == [30]


def test_run_records_out_of_range_positions(spark, tmp_path):
    feed = [
        make_delivery(op_id, "2024-06-03", quantity_executed=6 * 10**11)
        for op_id in "12"
    ]
    instruments = [dict(figi="F", ticker="T", isin="I")]
    data_dir = write_tables(
        tmp_path / "in",
        raw_operations=feed,
        instruments=instruments,
        quotes=[],
        stock_splits=[],
    )
    run = run_feed_reports(spark, RunSettings(data_dir, str(tmp_path), AS_OF))
    assert (
        values(run["out_of_range_positions"], "isin", "quantity") == [("I", None)]
        and run["valuation"].isEmpty()
    )


def test_csv_sink_clears_account_with_no_remaining_operations_or_balances(
    spark, tmp_path
):
    feed = [make_delivery("1", "2024-06-03")]
    cash = [{"currency": "RUB", "balance": 1}]
    for row_count in (1, 0):
        balances = [answer({"payload": {"currencies": cash[:row_count]}}, account="a")]
        data_dir = write_tables(
            tmp_path / "in",
            raw_operations=feed,
            balance_payloads=balances,
            instruments=[],
        )
        assert (
            files.account_csv_sink(spark, data_dir, output=str(tmp_path)).count()
            == row_count
        )
        assert (
            balance_store(spark, str(tmp_path / "balances")).read().count() == row_count
        )
        feed.append(make_delivery("1", "2024-06-04", status="Decline"))


def test_quote_table_changes_propagate_to_store(spark, tmp_path):
    empty_tables = dict.fromkeys(
        ("raw_operations", "instruments", "searches", "charts", "instrument_pages"), ()
    )
    for isins in (["gone", "grown"], ["grown", "grown", "new"]):
        data_dir = write_tables(
            tmp_path / "in",
            quotes=[quote(1, isin, 1) for isin in isins],
            **empty_tables,
        )
        assert (
            values(
                market.quote_history_refresh(spark, data_dir, output=str(tmp_path)),
                "isin",
            )
            == isins
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"input_dir": ""},
        {"output_dir": None},
        {"as_of": "2024-07-01"},
        {"accounts": "7"},
    ],
)
def test_validation_error_names_invalid_setting(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        RunSettings(**{"input_dir": "in", "output_dir": "out", "as_of": AS_OF, **wrong})


def test_cli_fails_before_writing_when_input_is_missing(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "report",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                "--as-of",
                "2024-07-01",
            ]
        )
    assert (
        "charts is missing" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_cli_report_filters_by_account(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "report",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "2024-03-01",
            "--account",
            "007",
        ]
    )
    assert "holdings_summary" in capsys.readouterr().out
    assert [folder.name for folder in (tmp_path / "operations").glob("account=*")] == [
        "account=007"
    ]
    curve = spark.read.parquet(
        str(next(tmp_path.glob("runs/*/portfolio_return_curve")))
    )
    assert values(curve, "account", "date")[-1] == ("007", date(2024, 2, 29))
    assert next(tmp_path.glob("runs/*/charts/007.svg")).read_text().endswith("</svg>")


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    cli.main(["query", "split_schedule", "--input", odd_dir, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "results/split_schedule")),
        trades.split_schedule(spark, odd_dir),
    )
    reject_reasons = set(
        values(spark.read.parquet(str(tmp_path / "rejected_splits")), "problem")
    )
    assert reject_reasons == {
        "no_isin",
        "no_date",
        "no_ratio",
        "ratio_not_finite",
        "ratio_not_positive",
    }


def test_ledger_is_stored_chronologically_for_selected_currency(
    spark, odd_dir, tmp_path, many_blocks
):
    usd_ledger = ledger.settled_ledger(
        spark, odd_dir, currency="usd", output=str(tmp_path)
    )
    sort_keys = [
        (row["account"], row["dt"])
        for part in sorted(list_part_files(tmp_path))
        for row in pq.read_table(part).to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    rejected_df = ledger.operation_rejects(spark, odd_dir, currency="usd")
    all_operations = expected(odd_dir, "current_operations").select(["account", "id"])
    assert_same_rows(
        usd_ledger.select("account", "id").union(rejected_df.select("account", "id")),
        all_operations,
    )


def test_report_lines_are_sorted(spark, odd_dir):
    lines = reports.report_order(spark, odd_dir).collect()
    sort_keys = [(line.account, line.report, -round(line.figure, 6)) for line in lines]
    assert sort_keys == sorted(sort_keys)


def test_rerun_overwrites_stored_valuation(spark, odd_dir, tmp_path):
    valuation.position_valuation(
        spark, odd_dir, as_of=date(2024, 7, 5), output=str(tmp_path)
    )
    assert_same_rows(
        valuation.position_valuation(spark, odd_dir, output=str(tmp_path)),
        expected(odd_dir, "position_valuation"),
    )


def test_reports_read_stored_valuation_with_month_partition_pruning(
    spark, odd_dir, tmp_path
):
    valuation.position_valuation(
        spark, odd_dir, as_of=date(2024, 7, 5), output=str(tmp_path)
    )
    valuation_path = str(tmp_path / "valuation")
    for name in (
        "allocation_by_type",
        "correlation_pairs",
        "holdings_summary",
        "portfolio_return_curve",
    ):
        report = getattr(reports, name)(spark, "no such folder", stored=valuation_path)
        assert_same_rows(report, expected(odd_dir, name))
        assert "PartitionFilters: [isnotnull(month" in get_executed_plan(report)
    with pytest.raises(ValueError, match="no complete valuation"):
        reports.holdings_summary(
            spark, odd_dir, as_of=date(2024, 7, 6), stored=valuation_path
        )


def test_feed_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    feed = Tables(spark, odd_dir)["raw_operations"]
    table = merges.get_operations_table(spark, str(tmp_path))
    first, second, third = merges.split_by_arrival_time(feed, 3)
    for batch in (third, first, second, first):
        merges.upsert_feed_batch(table, batch)
    assert_same_rows(table.read(), current_operations(feed))


def test_ledger_refetch_merge_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = maintenance.ledger_refetch_merge(
            spark, odd_dir, output=str(tmp_path)
        )
    assert set(values(merged_df, "change")) == {"same", "untouched"}
    assert_same_rows(
        merged_df.drop("change"),
        expected(odd_dir, "ledger_refetch_merge").drop_columns("change"),
    )
    assert (
        merges.get_ledger_table(spark, str(tmp_path / "merged_ledger"))
        .added_by(2)
        .isEmpty()
    )


def test_nightly_valuation_is_append_only_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    start, end = date(2024, 5, 30), date(2024, 6, 4)
    full_book = Book.load(spark, odd_dir, end)
    all_trades = materialize(full_book.trades, "trades")
    quotes = materialize(full_book.quotes, "quotes")
    rolling = RollingValuation(spark, str(tmp_path))
    rolling.roll_to(all_trades, quotes, start)
    with pytest.raises(ValueError, match="run that day first"):
        rolling.advance(all_trades, quotes, end)
    for day_offset in (0, 1, 1, 2, 0, 3, 4):
        day = start + timedelta(day_offset)
        existing_files = list_part_files(tmp_path)
        is_today = col("date") == day
        rolling.advance(
            all_trades.filter(is_today), quotes.filter(is_today), day + timedelta(1)
        )
        assert existing_files <= list_part_files(tmp_path)
    assert_same_rows(rolling.read(), full_book.valuation)


def test_nightly_run_applies_backdated_changes_to_new_days_only(spark, tmp_path):
    base_trades = [
        trade(1, isin, 10, 100) for isin in ("bought", "split", "requoted", "same")
    ]
    quotes = [
        quote(1, isin, 100)
        for isin in ("bought", "split", "requoted", "same", "cancelled", "new")
    ]
    rolling = RollingValuation(spark, str(tmp_path))
    old_book = make_book(spark, [*base_trades, trade(2, "cancelled", 1, 1)], quotes)
    rolling.roll_to(old_book.trades, old_book.quotes, march_date(5))
    late_trades = [trade(3, "bought", 5, 100), trade(1, "new", 1, 100)]
    new_book = make_book(
        spark,
        base_trades + late_trades,
        [*quotes, quote(3, "requoted", 50)],
        [("split", 2, 10)],
    )
    for day in (6, 8):
        rolling.roll_to(new_book.trades, new_book.quotes, march_date(day))
    is_reported = col("date") < march_date(5)
    is_appended = col("date").between(march_date(5), march_date(7))
    assert_same_rows(
        rolling.read(),
        old_book.valuation.filter(is_reported).union(
            new_book.valuation.filter(is_appended)
        ),
    )


def test_incremental_valuation_nets_only_changed_holdings(spark, tmp_path, monkeypatch):
    rows = {
        f"{name} {isin}": trade(1, isin, 10, 100, account=name)
        for name in "ab"
        for isin in "ABCD"
    }
    quotes = [quote(1, isin, 100) for isin in "ABCD"]
    netting_inputs = []
    original_net = nightly.net_daily_trades
    table = merges.get_ledger_table(spark, str(tmp_path / "ledger"))
    rolling = RollingValuation(spark, str(tmp_path))

    def run_nightly(
        day: int, added: list[dict], removed: list[dict], splits=()
    ) -> list[str]:
        """Run the nightly job, check the new day against a full rebuild, and return the holdings that were netted."""
        table.commit(
            table.next_version(),
            *[make_df(spark, schemas.LEDGER, changes) for changes in (added, removed)],
        )
        table.compact(max_folders=1)
        book = make_book(spark, rows.values(), quotes, splits, march_date(day))
        netting_inputs.clear()
        rolling.follow(
            table,
            {**book.market, "instruments": make_df(spark, "instruments", [])},
            march_date(day),
        )
        is_new = col("date") == march_date(day - 1)
        assert_same_rows(rolling.read().filter(is_new), book.valuation.filter(is_new))
        return sorted(
            {
                " ".join(holding)
                for df in netting_inputs
                for holding in values(df, "account", "isin")
            }
        )

    monkeypatch.setattr(
        nightly,
        "net_daily_trades",
        lambda df: netting_inputs.append(df) or original_net(df),
    )
    assert run_nightly(5, list(rows.values()), []) == sorted(rows)
    rows["late"] = trade(2, "A", 5, 90)
    assert run_nightly(6, [rows["late"]], [rows.pop("b B")]) == ["a A"]
    rows["today"] = trade(6, "B", 1, 100)
    quotes.append(quote(3, "D", 50))
    assert run_nightly(7, [rows["today"]], [], [("C", 2, 10)]) == [
        "a B",
        "a C",
        "a D",
        "b C",
        "b D",
    ]


def test_cli_nightly_backfills_missed_days(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    ledger_dir = str(tmp_path / "streamed")
    nightly_args = ["nightly", "--input", odd_dir, "--output", str(tmp_path), "--as-of"]
    cli.main([*nightly_args, "2024-06-29"])
    with pytest.raises(SystemExit):
        cli.main([*nightly_args, "2024-07-01", "--ledger", ledger_dir])
    LedgerStream(ledger_dir, tables["instruments"]).start(
        replay(tables, "raw_operations")
    ).awaitTermination()
    cli.main([*nightly_args, "2024-07-01", "--ledger", ledger_dir])
    cli.main([*nightly_args, "2024-06-30"])
    assert_same_rows(
        RollingValuation(spark, str(tmp_path)).read(),
        expected(odd_dir, "position_valuation"),
    )


def test_nightly_run_processes_only_new_operations_and_changed_holdings(
    spark, tmp_path
):
    isins = {"F": "late", "G": "late", "S": "split", "U": "same"}
    instruments = make_df(
        spark,
        "instruments",
        [dict(figi=figi, ticker=figi, isin=isins[figi]) for figi in isins],
    )
    quotes = make_df(
        spark,
        "quotes",
        [dict(isin=isin, dt="2024-06-03", close_price=90) for isin in isins.values()],
    )
    table = merges.get_operations_table(spark, str(tmp_path / "known"))
    rolling = RollingValuation(spark, str(tmp_path))
    ledger_inputs = []

    def run_nightly(as_of: date, feed: list[dict], splits=()) -> dict:
        merges.upsert_feed_batch(table, make_df(spark, "raw_operations", feed))
        market_data = dict(
            instruments=instruments,
            quotes=quotes,
            stock_splits=make_df(spark, "stock_splits", splits),
        )
        ledger_inputs.clear()
        rolling.follow(
            table,
            market_data,
            as_of,
            lambda df: ledger_inputs.append(df) or build_ledger(df, instruments),
        )
        return market_data

    start, end = date(2024, 6, 5), date(2024, 6, 7)
    run_nightly(
        start,
        [
            make_delivery(name + figi, "2024-06-04", account=name, figi=figi)
            for name in "ab"
            for figi in isins
        ],
    )
    feed = [
        make_delivery("late", "2024-06-06"),
        make_delivery("new", "2024-06-06", figi="U", date="2024-06-05T00:00:00+03:00"),
    ]
    market_data = run_nightly(
        end, feed, [dict(isin="split", date="2024-06-06", ratio=2.0)]
    )
    assert {op_id for df in ledger_inputs for op_id in values(df, "id")} == {
        "late",
        "new",
        "aF",
        "aG",
        "aS",
        "bS",
    }
    rebuilt_df = Book(
        build_ledger(table.read(), instruments), market_data, end
    ).valuation
    is_new = col("date") >= start
    assert_same_rows(rolling.read().filter(is_new), rebuilt_df.filter(is_new))
