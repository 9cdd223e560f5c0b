"""Test cross-polytope LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyfolio.llm import neighbours, queries
from tallyfolio.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tallyfolio.llm.neighbours import VectorIndex, compute_recall
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    folder,
    read_sample_rows,
    table,
    to_tuples,
)


def compute_cosine_similarities(rows: list[tuple]) -> dict[int, dict[int, float]]:
    """Return the cosine similarity of each query vector to every other row."""
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        query_id: {
            vec_id: score
            for vec_id, score in zip(
                ids, (unit_vectors * query_vector).sum(axis=1).tolist()
            )
            if vec_id != query_id
        }
        for query_id, query_vector in zip(ids, unit_vectors)
        if query_id % 50 == 0
    }


def recall(results: list[tuple], rows: list[tuple]) -> float:
    """Return recall@5, asserting that the results have exact scores and are correctly ranked."""
    hits = []
    for query_id, scores in compute_cosine_similarities(rows).items():
        query_results = sorted(row[1:] for row in results if row[0] == query_id)
        true_neighbours = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :5
        ]
        assert [rank for rank, *_ in query_results] == list(
            range(1, len(true_neighbours) + 1)
        )
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for _, vec_id, score in query_results
        )
        assert query_results == sorted(query_results, key=lambda row: (-row[2], row[1]))
        hits += [vec_id in true_neighbours for _, vec_id, _ in query_results]
    return sum(hits) / len(hits)


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(32)]
            for row in range(32)
        ]
    )
    columns = np.random.default_rng(0).normal(size=(32, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / math.sqrt(32))


def test_probe_sequence_starts_at_home_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(20, 500, tables=2, seed=0)
    vectors = np.random.default_rng(1).normal(size=(9, 20))
    all_buckets = hasher.probe(vectors, 10**6)
    assert (
        hasher.axes == [32, 4]
        and (np.sort(all_buckets.reshape(9, -1)) == np.arange(2 * hasher.buckets)).all()
    )
    assert all(
        (hasher.probe(4 * vectors, probes) == all_buckets[:, :, :probes]).all()
        for probes in (1, 7)
    )
    assert (hasher.probe(-vectors)[:, :, 0] == all_buckets[:, :, -1]).all()


def test_recall_on_sample_data(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings", EMBEDDINGS_SCHEMA)
    assert recall(to_tuples(queries.nearest_neighbours(spark, large_dir)), rows) >= 0.9


def test_tuned_probe_count_generalizes_and_stays_low_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 48)).repeat(20, axis=0) + 0.5 * rng.normal(
        size=(4000, 48)
    )
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(table(spark, rows, EMBEDDINGS_SCHEMA), bucket_rows=4)
    probes = index.tune_probes(index.vectors.filter("vec_id % 50 > 0"), 5)
    query_df = index.vectors.filter("vec_id % 50 = 0")
    result_df = index.search(query_df, 5, probes)
    assert probes * neighbours.NUM_TABLES < index.hashes.buckets / 20
    assert compute_recall(result_df, index.exact_search(query_df, 5)) == pytest.approx(
        recall(to_tuples(result_df), rows)
    )
    assert recall(to_tuples(result_df), rows) >= 0.9


def test_full_recall_with_duplicates_and_skewed_bucket(
    spark, tmp_path, monkeypatch, tiny_batches
):
    monkeypatch.setattr(neighbours, "STRIP_ROWS", 16)
    rng = np.random.default_rng(3)
    duplicates = np.tile(rng.normal(size=16), (120, 1))
    near_duplicates = rng.normal(size=16) + 1e-3 * rng.normal(size=(120, 16))
    rows = list(enumerate(np.vstack([duplicates, near_duplicates]).tolist()))
    result_df = queries.nearest_neighbours(
        spark, folder(tmp_path, rows, "embeddings", EMBEDDINGS_SCHEMA)
    )
    assert recall(to_tuples(result_df), rows) == 1


def test_search_matches_exact_ranking_of_probed_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRIP_ROWS", 40)
    vectors = np.random.default_rng(4).normal(size=(900, 24))
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(
        table(spark, rows, EMBEDDINGS_SCHEMA), tables=3, bucket_rows=4
    )
    home_buckets = index.hashes.probe(vectors)
    probed_buckets = index.hashes.probe(vectors, 6)
    expected = []
    for query_id, scores in compute_cosine_similarities(rows).items():
        candidates = [
            vec_id
            for vec_id in scores
            if (home_buckets[vec_id] == probed_buckets[query_id]).any()
        ]
        expected += [
            (query_id, *ranked)
            for ranked in enumerate(
                sorted(candidates, key=scores.get, reverse=True)[:5], 1
            )
        ]
    result_df = index.search(index.vectors.filter("vec_id % 50 = 0"), 5, probes=6)
    assert sorted(row[:3] for row in to_tuples(result_df)) == expected


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [2.0]),
        (3, [2.0]),
        (3, [3.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = table(
        spark,
        [
            *valid_rows,
            (None, [1.0, 0.0]),
            *[(50, vector) for vector in invalid_vectors],
        ],
        EMBEDDINGS_SCHEMA,
    )
    result_df = VectorIndex.build(df).search(df.filter("vec_id % 50 = 0"), 5, probes=1)
    assert sorted(to_tuples(result_df)) == [
        (0, 1, 3, 1.0),
        (0, 2, 2, 0.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, tmp_path, rows):
    result_df = queries.nearest_neighbours(
        spark, folder(tmp_path, rows, "embeddings", EMBEDDINGS_SCHEMA)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()


def test_oversized_vector_is_fully_scored_without_increasing_index_dimension(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(600, 8)).tolist()))
    long_vector = [*rows[0][1], *[0.0] * 999_991, 0.5]
    index = VectorIndex.build(
        table(
            spark,
            [*rows, (650, long_vector), (651, [1.0, *[0.0] * 7, -1.0])],
            EMBEDDINGS_SCHEMA,
        )
    )
    actual = to_tuples(
        index.search(index.vectors.filter("vec_id IN (0, 650)"), 1),
        "query_id",
        "vec_id",
        "score",
    )
    expected_score = pytest.approx(
        np.linalg.norm(rows[0][1]) / np.linalg.norm(long_vector), abs=1e-12
    )
    assert index.dimension == 8 and sorted(actual) == [
        (0, 650, expected_score),
        (650, 0, expected_score),
    ]
