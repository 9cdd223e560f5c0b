"""Tests for scanning folders of CSV files. All malformed lines and files are synthetic."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfolio import schemas
from tallyfolio.queries import files
from tallyfolio.sources import csv_files, folders
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.csv_store import ledger_store, quote_store
from tests.builders import make_df, quote, trade, values, write_files
from tests.compare import assert_same_rows, get_executed_plan, expected, files_listed


def extract_archive(data_dir: str, table: str, folder: Path) -> str:
    archive = pq.read_table(f"{data_dir}/{table}.parquet")
    return write_files(
        folder,
        {
            name.lstrip("/"): content
            for name, content in zip(*archive.to_pydict().values())
        },
    )


def make_ledger_csv(*ids: str) -> str:
    return "id,dt\n" + "".join(f"{op_id},2021-03-01 10:00:00\n" for op_id in ids)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_folder_scan_with_mixed_headers_matches_archive_rows_and_rejects(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    archive = Tables(spark, data_dir)
    quote_scan = folders.scan_quote_folder(
        spark, extract_archive(data_dir, "quote_files", tmp_path / "prices [1]")
    )
    assert_same_rows(
        quote_scan.rows,
        expected(data_dir, "quotes_directory_scan").drop_columns("date"),
    )
    assert_same_rows(
        quote_scan.lines, folders.scan_quote_files(archive["quote_files"]).lines
    )

    folder = extract_archive(data_dir, "ledger_files", tmp_path / "ledgers")
    ledger_scan = folders.scan_ledger_folder(spark, folder)
    assert_same_rows(ledger_scan.rows, expected(data_dir, "ledger_folder_scan"))
    assert_same_rows(
        ledger_scan.lines, folders.scan_ledger_files(archive["ledger_files"]).lines
    )
    assert_same_rows(
        folders.scan_balance_folder(spark, folder),
        expected(data_dir, "balance_folder_scan"),
    )


def test_read_csv_files_round_trips_python_csv_writer_output(spark, tmp_path):
    rng, expected_rows = Random(1), []
    for file_index in range(40):
        header = rng.sample(
            ["a", "b", "c", *map(str, range(rng.choice([0, 50])))], rng.randint(1, 3)
        )
        header += [f"more {i}" for i in range(rng.choice([0, 70]))]
        rows = [
            {
                key: "".join(rng.choices('aя# ,"\n\r', k=rng.randrange(4))) + "."
                for key in header
            }
        ] * 2
        rows.append(dict.fromkeys(header, ""))
        with open(
            tmp_path / f"{file_index}.csv",
            "w",
            newline="",
            encoding=rng.choice(["utf-8", "utf-8-sig"]),
        ) as file:
            quoting, line_ending = rng.choice(
                [
                    (csv.QUOTE_MINIMAL, "\r\n"),
                    (csv.QUOTE_ALL, "\r\n"),
                    (csv.QUOTE_ALL, "\n"),
                ]
            )
            writer = csv.DictWriter(
                file, header[::-1], quoting=quoting, lineterminator=line_ending
            )
            writer.writeheader()
            file.write(line_ending)
            writer.writerows(rows)
        expected_rows += [
            (
                f"{file_index}.csv",
                record_number,
                row.get("a") or None,
                row.get("b") or None,
            )
            for record_number, row in enumerate(rows, 1)
        ]
    result_df = csv_files.read_csv_files(
        spark, str(tmp_path), ".csv", {"one": "a", "other": "b"}
    )
    assert values(result_df, "file", "record_number", "one", "other") == sorted(
        expected_rows
    )


def test_unclosed_quote_does_not_drop_subsequent_lines(spark, tmp_path):
    valid_lines = "2021-03-02,2\n2021-03-03,3\n"
    malformed_by_isin = {
        "P": '\n2021-03-01,"1\n',
        "D": '\n"2021-03-01,1\n',
        "H": ',"x\n',
    }
    write_files(
        tmp_path,
        {
            f"{isin}.csv": f"dt,close_price{fragment}{valid_lines}"
            for isin, fragment in malformed_by_isin.items()
        },
    )
    scan = folders.scan_quote_folder(spark, str(tmp_path))
    assert values(scan.rows.fillna(0), "isin", "close_price") == sorted(
        [("P", 0), *product(malformed_by_isin, [2, 3])]
    )
    assert scan.rejects.collect() == [("D.csv", 1, '"2021-03-01,1')]


def test_malformed_files_parse_identically_from_folder_and_archive(spark, tmp_path):
    rng = Random(2)
    tokens = ["x", "я", " ", ",", '"', "\n", "\r\n"]
    headers = {"a": "a", "b": "b"}
    malformed_texts = (
        "".join(rng.choices(tokens, k=rng.randrange(14))) + rng.choice("x\n")
        for _ in range(300)
    )
    contents = {
        f"{file_index}.csv": "a,b\n" + text
        for file_index, text in enumerate(malformed_texts)
    }
    archive_df = csv_files.parse_archived_files(
        spark.createDataFrame(contents.items(), "file string, content string"), headers
    )
    folder_df = csv_files.read_csv_files(
        spark, write_files(tmp_path, contents), ".csv", headers
    )
    assert_same_rows(folder_df.select(*archive_df.columns), archive_df)


def test_large_file_is_read_by_record_and_parsed_across_partitions(
    spark, tmp_path, settings, monkeypatch
):
    plans, materialize = [], csv_files.materialize

    def spy_materialize(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(csv_files, "materialize", spy_materialize)
    write_files(
        tmp_path,
        {
            "hot/operations.csv": make_ledger_csv(
                *[f'"line\n{n}"' for n in range(60_000)]
            )
            + "x,soon\n"
        },
    )
    with settings(
        {"parquet.block.size": 1 << 16, "spark.sql.files.maxPartitionBytes": 1 << 16}
    ):
        scan = folders.scan_ledger_folder(spark, str(tmp_path))
        partition_counts = values(
            scan.rows.groupBy(spark_partition_id()).count(), "count"
        )
    assert "FileScan csv" in plans[0] and "Generate" not in plans[0]
    assert sum(partition_counts) == 60_000 and max(partition_counts) < 20_000
    assert scan.rejects.collect() == [("hot/operations.csv", 60_001, "x,soon")]


def test_single_account_scan_lists_and_reads_one_file(spark, tmp_path, monkeypatch):
    write_files(
        tmp_path,
        {
            f"{account}/operations.csv": make_ledger_csv(account)
            for account in ("a", "b", "[ab]", "*", "b/c")
        },
    )
    monkeypatch.delattr(folders, "count_matches")
    for account in ("a", "[ab]"):
        with files_listed(monkeypatch) as listed_paths:
            scan = folders.scan_ledger_folder(
                spark, str(tmp_path), [account, "absent", "b/c", "..", ""]
            )
        assert values(scan.rows, "account", "id") == [
            (account, account)
        ] and listed_paths == {f"{tmp_path}/{account}/operations.csv"}


def test_archive_scan_pushes_down_account_filter(spark, odd_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": 2000}):
        result_df = files.operations_csv_scan(spark, odd_dir, accounts=["007"])
        assert values(result_df, "account") == [
            "007"
        ] and "EqualTo(file_path,007/operations.csv)" in get_executed_plan(result_df)


def test_exports_take_precedence_over_external_files_in_same_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "KEYS_AT_ONCE", 3)
    external_accounts = ["both", "emptied", "_theirs"]
    write_files(
        tmp_path,
        {
            f"{account}/operations.csv": make_ledger_csv("their line")
            for account in external_accounts
        },
    )
    export_df = make_df(
        spark,
        schemas.LEDGER,
        [
            trade(1, "I", 1, 1, account=account, id="ours")
            for account in ("both", "a/b")
        ],
    )
    ledger_store(spark, str(tmp_path)).replace(
        export_df, spark.createDataFrame([("emptied",)], "account string")
    )
    accounts_df = spark.createDataFrame(
        [(account,) for account in (*external_accounts, "a/b", "both", "absent", None)],
        "account string",
    )
    for accounts in (None, [*external_accounts, "a/b"], accounts_df):
        result_df = folders.scan_ledger_folder(spark, str(tmp_path), accounts).rows
        assert values(result_df, "account", "id") == [
            ("_theirs", "their line"),
            ("a/b", "ours"),
            ("both", "ours"),
        ]


def test_quote_scan_filters_by_isin_in_both_layouts(spark, tmp_path):
    write_files(
        tmp_path / "quotes",
        {f"{isin}.csv": "dt,close_price\n2021-03-01,1\n" for isin in "ABC"},
    )
    quote_store(spark, str(tmp_path / "quotes")).replace(
        make_df(spark, "quotes", [quote(1, isin, 2) for isin in "BD"])
    )
    all_rows = [("A", 1), ("B", 2), ("C", 1), ("D", 2)]
    for isins, expected_rows in (
        (["A", "B"], all_rows[:2]),
        (None, all_rows),
        ([], []),
    ):
        assert (
            values(
                folders.scan_quote_folder(spark, str(tmp_path), isins).rows,
                "isin",
                "close_price",
            )
            == expected_rows
        )


def test_empty_folders_return_no_rows(spark, tmp_path):
    assert folders.scan_ledger_folder(spark, str(tmp_path)).lines.isEmpty()
    assert folders.scan_quote_folder(spark, str(tmp_path)).lines.isEmpty()
