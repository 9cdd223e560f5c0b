"""Tests that shards are balanced, have contiguous slots and preserve the corpus's source distribution."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyfolio.llm import queries
from tallyfolio.llm.documents import document_key, stratum
from tallyfolio.llm.sharding import assign_shards, with_shards, write_shards
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_and_check_passthrough,
    table,
    to_tuples,
)


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert (
        max(counts[shard] for shard in range(num_shards))
        - min(counts[shard] for shard in range(num_shards))
        <= 1
    )


def test_every_row_gets_one_slot(spark, corpus):
    layout_df = queries.shard_layout(spark, corpus.folder)
    layout = layout_df.toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in corpus.rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    )
    assert (
        Counter(to_tuples(layout, "doc_id", "size", "text_crc32", "law", "grown_shard"))
        == expected
    )
    assert_balanced_and_contiguous(to_tuples(layout, "shard", "slot"), 16)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(layout_df))


def test_sources_are_interleaved_by_fractional_rank_regardless_of_partitioning(
    spark, many_blocks
):
    counts = {"hot": 700, "b": 201, None: 97, "rare": 3}
    sources = list(Counter(counts).elements())
    docs = table(
        spark, [(doc_id, "same text", source) for doc_id, source in enumerate(sources)]
    )
    baseline, repartitioned, reseeded = (
        sorted(
            to_tuples(assign_shards(df, 8, seed), "shard", "slot", "source", "doc_id")
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    fractional_ranks = [
        ((rank + 0.5) / n, source or "", source)
        for source, n in counts.items()
        for rank in range(n)
    ]
    assert [row[2] for row in baseline] == [
        source for *_, source in sorted(fractional_ranks)
    ]
    assert baseline == repartitioned != reseeded
    shard_source_counts = Counter((shard, source) for shard, _, source, _ in baseline)
    assert all(
        abs(shard_source_counts[shard, source] - n / 8) < 2
        for shard in range(8)
        for source, n in counts.items()
    )


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        to_tuples(
            assign_shards(table(spark, [(1, "a", "s")] * 3), 16), "shard", "slot"
        ),
        16,
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(table(spark, []), 0)


def test_with_shards_preserves_columns_and_duplicate_rows(spark):
    rows = make_edge_case_rows()
    docs = table(spark, rows)
    sharded_df = with_shards(docs.withColumn("slot", docs.source), 4)
    actual = collect_and_check_passthrough(
        sharded_df, "doc_id", "text", "source", "shard", "slot"
    )
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous([row[3:] for row in actual], 4)


def test_written_shards_are_sorted_by_slot(spark, tmp_path, many_blocks):
    write_shards(
        table(spark, [(doc_id, "x", "ab"[doc_id % 2]) for doc_id in range(90)]),
        str(tmp_path / "out"),
        3,
    )
    for shard in range(3):
        part_files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        ]
        assert len(part_files) > 1 and slots == list(range(30))


def test_shard_assignments_match_sort_and_split_reference(spark, many_blocks):
    docs = table(
        spark,
        [
            (doc_id, "x", [None, "a", "b", "b", "b"][doc_id % 5])
            for doc_id in range(203)
        ],
    )
    hashed_rows = docs.select(
        "source", xxhash64(lit(0), document_key(stratum())), "doc_id"
    ).collect()
    ranked_docs = []
    for source in (None, "a", "b"):
        source_rows = sorted(row[1:] for row in hashed_rows if row.source == source)
        ranked_docs += [
            ((rank + 0.5) / len(source_rows), source or "", doc_id)
            for rank, (_, doc_id) in enumerate(source_rows)
        ]
    expected, shard_sizes = [], Counter()
    for position, (*_, doc_id) in enumerate(sorted(ranked_docs)):
        shard = position * 7 // len(ranked_docs)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert sorted(
        to_tuples(assign_shards(docs, 7), "doc_id", "shard", "slot")
    ) == sorted(expected)
