"""Test hard negative mining and packed inner products against plain integer arithmetic."""

from __future__ import annotations

import math
from operator import mul
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyfolio.llm import hard_negatives
from tallyfolio.llm.hard_negatives import mine_hard_negatives
from tallyfolio.llm.packed_products import inner_products, quantize
from tests.llm.corpus import EMBEDDINGS_SCHEMA, read_sample_rows, table, to_tuples

LABELLED_SCHEMA = EMBEDDINGS_SCHEMA.append(pa.field("label", pa.int32()))


def reference_triples(
    rows: list[tuple], anchor_stride: int, positives=5, negatives=10, band=(30, 90)
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(256 * x) for x in vector
        ):
            valid_rows[vec_id] = min(
                (label, vector), valid_rows.get(vec_id, (label, vector))
            )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, (_, vector) in valid_rows.items()
    }
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        scores = {
            candidate: sum(map(mul, quantized[anchor], quantized[candidate]))
            for candidate in valid_rows
            if candidate != anchor
        }
        ranked = sorted(
            (n for n in scores if -(2**63) <= scores[n] < 2**63),
            key=lambda n: (-scores[n], n),
        )
        for positive in [
            n for n in ranked if valid_rows[n][0] == valid_rows[anchor][0]
        ][:positives]:
            low, high = (percent * scores[positive] for percent in band)
            negative_ids = [
                n
                for n in ranked
                if valid_rows[n][0] != valid_rows[anchor][0]
                and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negative_ids[:negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def mine_triples(
    spark,
    rows: list[tuple],
    anchor_stride: int,
    schema: pa.Schema = LABELLED_SCHEMA,
    **choices,
) -> list[tuple]:
    return sorted(
        to_tuples(
            mine_hard_negatives(
                table(spark, rows, schema),
                col("vec_id") % anchor_stride == 0,
                **choices,
            )
        )
    )


def make_random_rows(num_rows: int, dimension: int = 4, seed: int = 0) -> list[tuple]:
    """Generate labelled vectors with few distinct component values, so that many scores tie."""
    rng = Random(seed)
    return [
        (n, [rng.randint(-3, 4) / 8 for _ in range(dimension)], rng.randrange(3))
        for n in range(num_rows)
    ]


def make_edge_case_rows() -> list[tuple]:
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    return [
        *make_random_rows(60),
        *[(100 + 10 * i, vector, 0) for i, vector in enumerate(invalid_vectors)],
        *[
            (200, [1.0] * 4, None),
            (210, [], 1),
            (211, [0.0] * 4, 1),
            (220, [0.5], 2),
            (-300, [0.25] * 30_000, 2),
        ],
        *[
            (400, [1e7, -1e7, 3.0], 0),
            (401, [4e6, -4e6], 1),
            (402, [9e6], 0),
            (403, [1e12], 1),
            (2**63 - 1, [0.4], 1),
        ],
    ]


@given(st.data(), st.sampled_from([1, 3, 200, 10**4, 10**8, 10**15]))
@settings(deadline=None, max_examples=200)
def test_packed_products_are_exact_at_every_width(data, max_abs):
    component = st.one_of(
        st.integers(-max_abs, max_abs), st.sampled_from([-max_abs, max_abs])
    )
    vector = st.lists(component, max_size=9)
    anchors, candidates = (
        data.draw(st.lists(vector, min_size=1, max_size=max_size))
        for max_size in (4, 40)
    )
    operands = [
        quantize(pa.array(vectors, pa.list_(pa.float64())), 1)
        for vectors in (anchors, candidates)
    ]
    assert inner_products(*operands).tolist() == [
        [sum(map(mul, a, c)) for c in candidates] for a in anchors
    ]


def test_long_vector_does_not_increase_padding_of_short_vectors():
    groups = quantize(pa.array([[1.0] * 3, [1.0] * 100_000, [1.0] * 2]), 1)
    assert [group.values.shape for group in groups] == [(2, 3), (1, 100_000)]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", LABELLED_SCHEMA)
    assert mine_triples(spark, rows, 25) == reference_triples(rows, 25) != []


def test_small_tiles_and_batches_match_brute_force_with_ties_and_duplicates(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(hard_negatives, "HELD_COMPONENTS", 1000)
    monkeypatch.setattr(hard_negatives, "STREAMED_COMPONENTS", 8000)
    rows = [
        *make_random_rows(300),
        *[(n, [0.25, 0.125, 0.0, 0.25], n % 2) for n in range(300, 450)],
    ]
    options = dict(positives=3, negatives=4, band=(0, 100))
    assert mine_triples(spark, rows, 10) == reference_triples(rows, 10)
    assert mine_triples(spark, rows, 10, **options) == reference_triples(
        rows, 10, **options
    )


def test_edge_cases_match_brute_force(spark):
    extra_rows = [
        (None, [0.5] * 4, 0),
        (10, [0.5] * 4, 0),
        (10, [0.5] * 4, 0),
        (500, [1e300], 0),
        (510, [1.7e308], 0),
    ]
    rows = [*make_edge_case_rows(), *extra_rows]
    assert mine_triples(spark, rows, 10) == reference_triples(rows, 10)


def test_band_is_inclusive_and_string_labels_are_supported(spark):
    scores = {
        1: (100, "cat"),
        2: (91, "dog"),
        3: (90, "dog"),
        4: (30, "ox"),
        5: (29, "dog"),
        6: (-5, "cat"),
    }
    rows = [
        (0, [1 / 256], "cat"),
        *[(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()],
    ]
    actual = mine_triples(
        spark, rows, 100, EMBEDDINGS_SCHEMA.append(pa.field("label", pa.string()))
    )
    assert actual == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0), (1, [0.5], 1)]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert mine_triples(spark, rows, 100) == []


def test_rejects_band_above_positive_score(spark):
    with pytest.raises(ValueError, match="band"):
        mine_triples(spark, [], 1, band=(50, 120))
