"""Test source mixing targets against an iterative redistribution reference, and check sampling guarantees."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyfolio.llm import queries
from tallyfolio.llm.documents import document_key, stratum
from tallyfolio.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_and_check_passthrough,
    table,
    to_tuples,
    words,
)


def reference_redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def make_weights_df(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_sampled_source_sizes_are_close_to_targets(spark, corpus):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for (_, text, source), count in Counter(corpus.rows).items():
        sizes[source] += count * len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], count * len(words(text)))
    targets = reference_redistributed_targets(sizes)
    plan = queries.source_mix(spark, corpus.folder).collect()
    expected = Counter(
        (doc_id, len(words(text)), source) for doc_id, text, source in corpus.rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected
    for row in plan:
        sampling_rate = row.target / (row.source_size or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(1, "x", source) for source in (None, "b", "\U0001f600", "Ａ", "B", "", "b")],
    )
    assert dict(to_tuples(cyclic_weights(docs, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "Ａ": 5,
        "\U0001f600": 2,
        None: 1,
    }


def test_shared_offset_gives_exact_counts_across_blocks(spark, many_blocks):
    docs = table(
        spark,
        [
            (doc_id, "one two", "hot" if doc_id < 900 else "small")
            for doc_id in range(1000)
        ],
    )
    weights = make_weights_df(spark, ("hot", 3.0), ("small", 1.0))
    plans = [
        sorted(to_tuples(plan_mix(df, weights, 0.5, 2, seed), "doc_id", "copies"))
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    ]
    assert plans[0] == plans[1] != plans[2]
    for plan in plans:
        assert [
            sum(copies for _, copies in source_rows)
            for source_rows in (plan[:900], plan[900:])
        ] == [375, 125]


def test_excludes_unweighted_sources_and_caps_oversampling(spark):
    docs = table(
        spark,
        [(1, "a b c", source) for source in ("in", "zero", "nan", "absent", None)],
    )
    weights = make_weights_df(
        spark,
        ("in", 1.0),
        ("in", 1.0),
        ("zero", 0.0),
        ("nan", math.nan),
        (None, 1.0),
        ("other", 9.0),
    )
    actual = dict(to_tuples(plan_mix(docs, weights, 10, 3), "source", "copies"))
    assert actual == {"in": 3, None: 3, "zero": 0, "nan": 0, "absent": 0}


def test_mix_replicates_rows_according_to_plan(spark):
    rows = make_edge_case_rows()
    docs = table(spark, rows)
    weights = cyclic_weights(docs, (5, 2, 1))
    expected = Counter()
    for row in plan_mix(docs, weights, 1.5, 2).collect():
        expected[row.doc_id, row.size, row.source] += row.copies
    mixed = collect_and_check_passthrough(mix_sources(docs, weights, 1.5, 2))
    assert (
        Counter((doc_id, len(words(text)), source) for doc_id, text, source in mixed)
        == +expected
    )
    assert set(mixed) <= set(rows)


def test_plan_matches_systematic_sampling_per_source(spark, many_blocks):
    rows = [
        (doc_id, "w " * (doc_id % 7), [None, "a", "b", "c", "c", "c"][doc_id % 6])
        for doc_id in range(300)
    ]
    docs = table(spark, rows)
    sizes = Counter()
    expected = {}
    for _, text, source in rows:
        sizes[source] += len(words(text))
    hashes = docs.select(
        "doc_id", xxhash64(lit(0), document_key(stratum())), xxhash64(lit(0), stratum())
    )
    hashes = {doc_id: row_hashes for doc_id, *row_hashes in hashes.collect()}
    for source, target in reference_redistributed_targets(sizes).items():
        sorted_docs = sorted(
            (len(words(text)), hashes[doc_id], doc_id)
            for doc_id, text, doc_source in rows
            if doc_source == source
        )
        position = Fraction(sorted_docs[0][1][1] % 10**9, 10**9)
        step = round(Fraction(target) / sizes[source], 10)
        for *_, doc_id in sorted_docs:
            expected[doc_id] = math.floor(position + step) - math.floor(position)
            position += step
    assert (
        dict(
            to_tuples(
                plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), 1.5, 2),
                "doc_id",
                "copies",
            )
        )
        == expected
    )
