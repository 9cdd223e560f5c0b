"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tallyfolio.llm import queries
from tallyfolio.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    collect_and_check_passthrough,
    generate_text,
    table,
    to_tuples,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def reference_links(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_links(spark, fingerprints, max_distance: int, **options) -> list[tuple]:
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    return to_tuples(link_fingerprints(df, max_distance, **options))


def test_groups_match_all_pairs_reference(spark, corpus):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in corpus.rows]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(
        fingerprints, reference_links(fingerprints, 3)
    )
    expected = Counter()
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        expected[doc_id, f"{fingerprint:016x}", min(member_ids, default=None)] += 1
    assert Counter(to_tuples(queries.simhash_groups(spark, corpus.folder))) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_components_match_reference_regardless_of_differing_bit_positions(
    spark, distance
):
    rng = Random(distance)
    fingerprints = {0, 1, 2**63, 2**63 + 2**31 + 1}
    for _ in range(120):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), distance + rng.choice([0, 0, 1]))
            )
    signed = {fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints}
    assert find_connected_components(
        signed, compute_links(spark, signed, distance)
    ) == find_connected_components(signed, reference_links(signed, distance))


def test_large_bucket_compared_in_strips_preserves_components_with_fewer_edges(spark):
    rng = Random(3)
    dense = {high << 32 | low for high in (0, 1) for low in range(256)}
    sparse = {
        0xFFFF << 32 | high << 60 | rng.getrandbits(19)
        for high in (0, 1)
        for _ in range(200)
    }
    reference_edges = reference_links(dense | sparse, 3)
    actual_edges = compute_links(spark, dense | sparse, 3, strip_size=16)
    assert find_connected_components(
        dense | sparse, actual_edges
    ) == find_connected_components(dense | sparse, reference_edges)
    assert len(actual_edges) < len(reference_edges) / 8


def test_drop_near_duplicates_keeps_one_row_per_group(spark, tiny_batches):
    original = generate_text(99, 4000)
    rows = [
        *make_edge_case_rows(),
        (102, original, "a"),
        (101, original + " appended", "b"),
    ]
    rows += [(103, original.replace("k", "K"), "c")]
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(table(spark, rows))
    )
    duplicates = {
        (2, ""),
        (3, rows[2][1]),
        (None, None),
        (8, generate_text(8)),
        (None, generate_text(8)),
        rows[-3][:2],
        rows[-1][:2],
    }
    assert Counter(deduplicated) == Counter(
        row for row in rows if row[:2] not in duplicates
    )
