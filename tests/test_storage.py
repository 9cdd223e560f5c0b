"""Tests for the storage layer: round trips, partial overwrites and interrupted writes."""

from __future__ import annotations

import csv
from datetime import date
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest

from tallyfolio import schemas
from tallyfolio.sources.folders import scan_ledger_folder
from tallyfolio.storage import csv_store, files, mounted_csv, scratch
from tallyfolio.storage.csv_store import ledger_store
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.versioned import VersionedTable
from tests.builders import make_df, trade, values
from tests.compare import assert_same_rows, get_executed_plan


def ledger(spark, rows):
    return make_df(spark, schemas.LEDGER, rows)


def test_csv_round_trip_preserves_edge_case_strings_and_account_names(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        " x ",
        "l\nm",
        "l\r\nm",
        "\r",
        "#c",
        '\\"',
        "null",
        "Ж",
        "a/b=c%20+",
        "007",
        "_x",
        "..",
    ]
    texts += ["Ж" * 300, "Ж" * 301, "__HIVE_DEFAULT_PARTITION__"]
    rows = [trade(1, text, 3, 0.000001, account=text, id=text) for text in texts]
    rows = ledger(spark, [*rows, trade(1, "A", 1, 1, account="")])
    store = ledger_store(spark, str(tmp_path))
    store.replace(rows)
    assert_same_rows(store.read(), rows)
    assert values(store.read(["007", "Ж", "", "absent"]), "account") == ["", "007", "Ж"]
    assert [path.split("/")[-2] for path in store.read(["007"]).inputFiles()] == [
        "account=007"
    ]
    assert store.read(["absent"]).isEmpty()


def test_csv_overwrites_only_the_given_keys(spark, tmp_path):
    store = ledger_store(spark, str(tmp_path))
    store.replace(
        ledger(
            spark,
            [
                trade(1, "old", 1, 1, account=name)
                for name in ("kept", "replaced", "emptied")
            ],
        )
    )
    keys_df = spark.createDataFrame([("replaced",), ("emptied",)], "account string")
    store.replace(ledger(spark, [trade(2, "", 1, 1, account="replaced")]), keys_df)
    assert values(store.read(), "account", "isin") == [
        ("kept", "old"),
        ("replaced", None),
    ]
    (header_only_file,) = (tmp_path / "account=emptied").glob("*.csv")
    assert header_only_file.read_text() == ",".join(schemas.LEDGER.names[1:]) + ",key\n"


def test_large_account_is_written_in_time_order_by_multiple_tasks(
    spark, tmp_path, many_blocks
):
    ledger_store(spark, str(tmp_path)).replace(
        ledger(spark, [trade(1 + step * 7 % 31, "A", 1, 1) for step in range(200)])
    )
    parts = sorted((tmp_path / "account=a").glob("*.csv"))
    times = [
        row["dt"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(parts) > 5 and len(times) == 200 and times == sorted(times)


def test_duplicate_rows_are_preserved_and_written_by_multiple_tasks(spark, tmp_path):
    store = ledger_store(spark, str(tmp_path))
    store.replace(ledger(spark, [trade(1, "A", 1, 1)] * 200).repartition(8))
    assert (
        len(list(tmp_path.glob("account=a/*.csv"))) > 2 and store.read().count() == 200
    )


def test_direct_writes_of_small_partitions_match_spark_writer(
    spark, tmp_path, monkeypatch
):
    texts = ["a,b", '"', " x ", "l\nm", "l\r\nm", "\r", "#c", '\\"', "Ж", "", None]
    rows = [
        trade(day, text, 1, 1, account=f"{n}{text}", id=text)
        for n in range(4)
        for text in texts
        for day in (2, 1)
    ]
    direct_store, spark_store = (
        ledger_store(spark, str(tmp_path / name)) for name in ("direct", "usual")
    )
    direct_store.replace(ledger(spark, rows))
    monkeypatch.setattr(csv_store, "mounted_path", lambda spark, path: None)
    spark_store.replace(ledger(spark, rows))
    assert len(list(tmp_path.glob("direct/*/part-00000.csv"))) >= 4 * len(texts) - 8
    assert_same_rows(direct_store.read(), spark_store.read())
    assert_same_rows(direct_store.read(), direct_store.as_read(ledger(spark, rows)))


def test_overwrite_leaves_no_stale_rows_as_partitions_grow_and_shrink(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(mounted_csv, "_HELD_BYTES", 500)
    store = ledger_store(spark, str(tmp_path))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        for days in (1, 2, 9, 2):
            rows = [
                trade(1 + day, "A", days, 1, account=f"a{n}")
                for n in range(20)
                for day in range(days)
            ]
            store.replace(ledger(spark, rows))
            assert_same_rows(store.read(), ledger(spark, rows))


def test_small_files_are_compacted_on_load(spark, tmp_path, settings):
    store = ledger_store(spark, str(tmp_path))
    store.replace(
        ledger(spark, [trade(1, "A", 1, 1, account=f"a{n}") for n in range(100)])
    )
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 2,
        }
    ):
        loaded_df = csv_store.load_small_files(store.read(), "ledger")
    assert len(loaded_df.inputFiles()) <= 3 and loaded_df.count() == 100


def test_exports_of_many_selected_accounts_are_scanned_by_few_tasks(
    spark, tmp_path, settings
):
    ledger_df = ledger(
        spark, [trade(1, "A", 1, 1, account=f"a{n}") for n in range(100)]
    )
    ledger_store(spark, tmp_path.as_uri()).replace(ledger_df)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 2,
        }
    ):
        scan = scan_ledger_folder(spark, tmp_path.as_uri(), ledger_df)
    assert len(scan.lines.inputFiles()) <= 3
    assert_same_rows(scan.rows, ledger_df)


def test_csv_file_can_be_edited_manually(spark, tmp_path):
    store = ledger_store(spark, str(tmp_path))
    store.replace(ledger(spark, [trade(1, "wrong", 1, 1)]))
    (file,) = tmp_path.glob("account=a/*.csv")
    file.write_text(file.read_text().replace("wrong", "right"))
    assert values(store.read(), "isin") == ["right"]


def test_rerun_overwrites_only_partitions_present_in_input(spark, tmp_path):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    files.overwrite_partitions(
        spark.createDataFrame([(may, 1), (june, 2)], "month date, n int"),
        str(tmp_path),
        "month",
    )
    stored_df = files.overwrite_partitions(
        spark.createDataFrame([(june, 3)], "month date, n int"), str(tmp_path), "month"
    )
    assert values(stored_df, *stored_df.columns) == [(may, 1), (june, 3)]


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        [tuple(row) for row in rows], "key string, value string"
    )


def read_contents(table, version=None):
    return ["".join(row) for row in values(table.read(version), "key", "value")]


def test_commits_replace_all_rows_for_key_and_preserve_history(pairs, tmp_path):
    table = VersionedTable.create(str(tmp_path), pairs("a1", "a2", "b1", "c1"), ["key"])
    table.commit(1, pairs("a3", "d1"), replacing=pairs("a-", "b-"))
    table.commit(5, pairs("b2"))
    assert read_contents(table) == ["a3", "b2", "c1", "d1"]
    assert read_contents(table, 4) == ["a3", "c1", "d1"]
    assert read_contents(table, -1) == []
    assert values(table.added_by(1), "key") == ["a", "d"]
    with pytest.raises(ValueError, match="at version 5"):
        table.commit(3, pairs("e1"))


def test_incomplete_commit_is_ignored_and_completed_commit_is_immutable(
    pairs, tmp_path
):
    table = VersionedTable.create(str(tmp_path), pairs("a1"), ["key"])
    table.commit(1, pairs("a2"), replacing=pairs("a-"))
    (sorted(tmp_path.iterdir())[-1] / "_SUCCESS").unlink()
    assert read_contents(table) == ["a1"] and table.next_version() == 1
    table.commit(1, pairs("a3"), replacing=pairs("a-"))
    table.commit(1, pairs("a4"), replacing=pairs("a-"))
    assert read_contents(table) == ["a3"]


def test_compaction_preserves_all_versions(pairs, tmp_path):
    rng = Random(4)
    table = VersionedTable.create(str(tmp_path), pairs("a0", "b0"), ["key"])
    history = [["a0", "b0"]]
    for version in range(1, 7):
        added_row, removed_key = f"{rng.choice('abc')}{version}", rng.choice("abc")
        table.commit(version, pairs(added_row), replacing=pairs(f"{removed_key}-"))
        table.compact(max_folders=2)
        history.append(
            sorted([added_row, *[row for row in history[-1] if row[0] != removed_key]])
        )
    assert [read_contents(table, version) for version in range(7)] == history
    assert len({path.rsplit("/", 3)[1] for path in table.read().inputFiles()}) <= 2


def test_compacting_small_commits_does_not_rewrite_large_base_files(
    spark, pairs, tmp_path
):
    large_df = spark.range(5000).selectExpr(
        "string(id) AS key", "md5(string(id)) AS value"
    )
    table = VersionedTable.create(str(tmp_path), large_df, ["key"])
    base_files = set(table.read().inputFiles())
    for version in (1, 2):
        table.commit(
            version, pairs(f"0{version}"), replacing=pairs("0-", f"{version}-")
        )
    table.compact(max_folders=2)
    assert (
        base_files < set(table.read().inputFiles())
        and len(list(tmp_path.iterdir())) == 4
    )
    assert values(table.read().filter("key IN ('0', '1', '2')"), "key", "value") == [
        ("0", "2")
    ]


def test_table_with_few_deleted_keys_is_read_without_shuffle(
    spark, pairs, tmp_path, settings
):
    large_df = spark.range(5000).selectExpr(
        "string(id) AS key", "md5(string(id)) AS value"
    )
    table = VersionedTable.create(str(tmp_path), pairs("a1", "b1"), ["key"])
    table.commit(1, large_df, replacing=pairs("a-"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            "hashpartitioning" not in get_executed_plan(table.read())
            and table.read().count() == 5001
        )


def session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_shared_checkpoint_dir(spark):
    assert (
        scratch.get_checkpoint_folder(session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_folder(session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session("yarn"))
    (materialized_path,) = scratch.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert (
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in materialized_path
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_scans_of_many_selected_accounts_run_concurrently(spark, tmp_path, monkeypatch):
    ledger_df = ledger(spark, [trade(1, "A", 1, 1, account=f"a{n}") for n in range(8)])
    ledger_store(spark, str(tmp_path)).replace(ledger_df)
    all_started = Barrier(3, timeout=120)

    def wait_then_load(lines_df, label):
        all_started.wait()
        return csv_store.load_small_files(lines_df, label)

    monkeypatch.setattr("tallyfolio.sources.folders._KEYS_PER_SCAN", 3)
    monkeypatch.setattr("tallyfolio.sources.folders.load_small_files", wait_then_load)
    assert_same_rows(
        scan_ledger_folder(spark, str(tmp_path), ledger_df).rows, ledger_df
    )
