"""Test line deduplication against its reference SQL, and the sorted runs that store its line hashes."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfolio.llm import documents, line_dedup, queries, sql
from tallyfolio.llm.line_dedup import dedup_batch, dedup_lines
from tallyfolio.llm.line_runs import LineRunStore
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import (
    lower_ascii,
    collect_and_check_passthrough,
    table,
    to_tuples,
)

COPYRIGHT_NOTICE = "All rights are réserved"


def hashes(spark, start: int, end: int, owner: int):
    columns = (
        "unhex(md5(string(id))) AS line_hash",
        f"{owner}L AS owner",
        "1L AS holders",
    )
    return spark.range(start, end).selectExpr(*columns)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                -math.inf if doc_id is None else doc_id
            )
    owners = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owners.get(normalize_line(line), doc_id) == doc_id
        ]
        digest = hashlib.sha256("\n".join(retained_lines).encode()).hexdigest()
        results.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    return results


def test_results_match_sql_and_brute_force(spark, corpus):
    actual = queries.deduplicated_lines(spark, corpus.folder)
    assert_same_rows(
        actual, run_sql(corpus.folder, sql.DEDUPLICATED_LINES, ["documents"])
    )
    assert Counter(to_tuples(actual)) == Counter(reference_dedup(corpus.rows))
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(actual))


@pytest.mark.parametrize(("batches", "sieve_keys"), [(1, 0), (5, 100)])
def test_results_match_hand_computed_cases(spark, monkeypatch, batches, sieve_keys):
    monkeypatch.setattr(documents, "SIEVE_KEYS", sieve_keys)
    two_doc_line = "In only two documents, but often"
    short_line = "é" * 19
    min_length_line = "é" * 20
    cases = {
        (None, f"{COPYRIGHT_NOTICE}\n"): ("", 2, 1),
        (
            1,
            f"\t{COPYRIGHT_NOTICE} \r\nown\nALL RIGHTS ARE RéSERVED\n{COPYRIGHT_NOTICE.upper()}",
        ): (f"own\n{COPYRIGHT_NOTICE.upper()}", 4, 2),
        (2, f"{two_doc_line}\n{two_doc_line}\n{short_line}\n{min_length_line}"): (
            f"{two_doc_line}\n{two_doc_line}\n{short_line}",
            4,
            1,
        ),
        (3, f"{short_line}\n\n{min_length_line}\n{two_doc_line}"): (
            f"{short_line}\n\n{two_doc_line}",
            4,
            1,
        ),
        (3, two_doc_line): (two_doc_line, 1, 0),
        (4, COPYRIGHT_NOTICE): ("", 1, 1),
        (5, None): (None, 1, 0),
        (
            9,
            f"{COPYRIGHT_NOTICE}\n{short_line}\n{min_length_line}\n{COPYRIGHT_NOTICE}",
        ): (
            f"{COPYRIGHT_NOTICE}\n{short_line}\n{min_length_line}\n{COPYRIGHT_NOTICE}",
            4,
            0,
        ),
    }
    docs = table(spark, cases)
    deduplicated = dedup_lines(docs.withColumn("n_lines", docs.source), batches=batches)
    actual = collect_and_check_passthrough(
        deduplicated, "doc_id", "text", "n_lines", "n_dropped"
    )
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *expected) for (doc_id, _), expected in cases.items()), key=str
    )


def test_incremental_dedup_keeps_first_occurrence(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path / "it's here"), buckets=2)
    first_batch = table(spark, [(1, COPYRIGHT_NOTICE)])
    second_batch = table(spark, [(2, f"{COPYRIGHT_NOTICE}\nnew")])
    assert to_tuples(dedup_batch(first_batch, store, 0), "text") == [
        (COPYRIGHT_NOTICE,)
    ]
    for _ in range(2):
        assert to_tuples(dedup_batch(second_batch, store, 1), "text") == [("new",)]


def test_line_repeated_across_batches_is_dropped_once_min_documents_is_reached(
    spark, tmp_path, settings, monkeypatch
):
    store = LineRunStore(spark, str(tmp_path), buckets=3)
    captured_dfs = []
    original_materialize = line_dedup.materialize
    original_write = LineRunStore._write

    def process_batch(batch_id: int) -> list[tuple]:
        return to_tuples(
            dedup_batch(
                table(spark, [(batch_id, f"own\n{COPYRIGHT_NOTICE}")]),
                store,
                batch_id,
                min_documents=3,
            ),
            "text",
        )

    assert [process_batch(batch_id) for batch_id in range(4)] == [
        [(f"own\n{COPYRIGHT_NOTICE}",)]
    ] * 2 + [[("own",)]] * 2

    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    monkeypatch.setattr(
        LineRunStore,
        "_write",
        lambda self, df, *args: captured_dfs.append(df)
        or original_write(self, df, *args),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert process_batch(4) == [("own",)]
        downstream = [
            operators
            for df in captured_dfs
            for operators in get_downstream_operators(
                get_executed_plan(df), "line_run_"
            )
        ]
    assert len(downstream) == 5 and all(
        "SortMergeJoin" in operators and "Exchange" not in operators
        for operators in downstream
    )


def get_downstream_operators(plan: str, source: str) -> list[str]:
    """For each scan of ``source``, return the chain of plan operators that its rows pass through."""
    ancestors, chains = {}, []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        } | {depth: line}
        chains += ["\n".join(ancestors.values())] * (source in line)
    return chains


def test_runs_stay_disjoint_sorted_and_compacted(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path), buckets=2, fanout=2)
    assert store.read().isEmpty()
    for batch_id in range(5):
        store.add(
            batch_id, hashes(spark, 5 * batch_id, 10 * batch_id + 10, owner=batch_id)
        )
    assert [run[:3] for run in store.live()] == [(2, 0, 3), (0, 4, 4)]
    assert dict(to_tuples(store.read().groupBy("owner").count())) == dict.fromkeys(
        range(5), 10
    )
    for part_file in Path(store.live()[0].path).glob("*.parquet"):
        stored_hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert stored_hashes == sorted(stored_hashes)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]


def test_ignores_incomplete_run_and_shuffles_only_new_batch(
    spark, tmp_path, monkeypatch
):
    store = LineRunStore(spark, str(tmp_path), buckets=3)
    original_write = LineRunStore._write
    plans = []
    store.add(0, hashes(spark, 0, 10, owner=0))
    store.add(1, hashes(spark, 5, 12, owner=-1))
    Path(store.live()[-1].path, "_SUCCESS").unlink()

    def spy_write(self, df, *args):
        plans.append(get_executed_plan(df))
        original_write(self, df, *args)

    monkeypatch.setattr(LineRunStore, "_write", spy_write)
    store.add(1, hashes(spark, 5, 15, owner=1))
    assert dict(to_tuples(store.read().groupBy("owner").count())) == {0: 10, 1: 5}
    assert (
        re.search("SortMergeJoin.*LeftAnti", plans[0])
        and plans[0].count("Exchange") == 1
    )
