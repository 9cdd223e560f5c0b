"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH and exact reranking.

Adjacent buckets are grouped into cells. Indexed vectors are shuffled to their cell, and each query is shuffled once to
each cell it probes, regardless of how many buckets it probes there. Scores are then computed by matrix multiplication
per bucket, so candidate pairs are never materialized as rows and tasks emit only each query's top matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    median,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfolio.llm.cross_polytope import CrossPolytopeHash
from tallyfolio.llm.text_arrays import positions_in_groups
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.session import default_settings
from tallyfolio.storage.scratch import materialize

NUM_TABLES = 8
ROWS_PER_BUCKET = 128
TARGET_RECALL = 0.97
TUNING_QUERIES = 256

# Limits how many hash tables have shuffle files on disk at once during a search. Does not affect the result.
TABLES_PER_PASS = 2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BUCKETS_PER_CELL = 32

# Skewed cells are salted into strips of about this many rows or bytes, which separate tasks can search.
STRIP_ROWS = 8192
STRIP_BYTES = 64 << 20
_QUERY_BATCH_SIZE = 64
_HASH_BATCH_BYTES = 2 << 20

# Matrix multiplication may round equal cosines differently, so candidates within this tolerance of the k-th score
# are rescored individually.
_ROUNDING_TOLERANCE = 1e-12


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the valid rows, deduplicated by ID.

    Drops rows with a null ID and vectors that are null, empty, all zero or contain a null or non-finite component.
    For duplicate IDs, the lexicographically smallest vector is kept.
    """
    return (
        _filter_valid_vectors(rows)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index storing each vector from ``select_valid_vectors`` with its bucket in every table of ``hashes``.

    Searches return ``query_id``, ``rank`` (1-based), ``vec_id`` and the cosine ``score`` in double precision. Ties go
    to the smaller ID, and a query never matches its own ID. An empty index or query table gives no rows. Extra columns
    are ignored.

    Vectors may differ in length and are treated as zero-padded. ``dimension`` is their median length. Longer vectors
    are folded to that length for hashing but scored in full, so one very long vector doesn't force padding on the rest.
    """

    vectors: DataFrame
    size: int
    dimension: int
    hashes: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        tables: int = NUM_TABLES,
        bucket_rows: float = ROWS_PER_BUCKET,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid rows, scaling the bucket count so that each bucket holds about ``bucket_rows`` rows."""
        median_length = coalesce(ceil(median(F.size("embedding"))), lit(1))
        count, dimension = (
            _filter_valid_vectors(rows).agg(F.count("*"), median_length).first()
        )
        hashes = CrossPolytopeHash(dimension, count / bucket_rows, tables, seed)
        vectors_df = _materialize_with_cleanup(
            select_valid_vectors(rows).withColumn(
                "buckets", _assign_buckets(hashes, dimension)
            ),
            "vector-index",
        )
        return cls(vectors_df, vectors_df.count(), dimension, hashes)

    def search(
        self, queries_df: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours from its ``probes`` closest buckets in each hash table.

        ``probes`` defaults to the result of ``tune_probes``. Queries with fewer than ``k`` candidates fall back to
        exact search, so a query gets fewer than ``k`` results only if the index has too few other vectors.
        """
        queries_df = _materialize_with_cleanup(
            select_valid_vectors(queries_df).filter(lit(self.size > 0)),
            "queries",
            self.size,
        )
        probes = probes or self.tune_probes(queries_df, k)
        candidates_df = self._contenders(k)
        tables = self.hashes.tables
        by_cell = candidates_df.select(explode("buckets").alias("bucket")).groupBy(
            _cell_id().alias("cell")
        )
        strip_counts_df = by_cell.agg(
            ceil(F.count("*") / self._strip_rows).alias("strips")
        )
        skewed_cells_df = _materialize_with_cleanup(
            strip_counts_df.filter(col("strips") > 1), "crowded-cells", self.size
        )
        table_groups = [
            tables[start : start + TABLES_PER_PASS]
            for start in tables[::TABLES_PER_PASS]
        ]
        results = [
            self._search_tables(
                candidates_df, queries_df, skewed_cells_df, group, probes, k
            )
            for group in table_groups
        ]
        results = _materialize_with_cleanup(
            _rank_neighbours(reduce(lambda acc, df: acc.union(df), results), k),
            "neighbours",
            self.size,
        )

        complete_ids_df = results.filter(col("rank") == k).select("query_id")
        fallback_df = queries_df.join(
            complete_ids_df.toDF("vec_id"), "vec_id", "left_anti"
        )
        if fallback_df.isEmpty():
            return results
        return results.join(complete_ids_df, "query_id", "left_semi").union(
            self.exact_search(fallback_df, k)
        )

    def exact_search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's exact ``k`` nearest neighbours by brute force.

        Every query is replicated to every strip of the index, so this is intended for small query sets.
        """
        num_strips = lit(max(1, math.ceil(self.size / self._strip_rows)))
        single_cell = {"cell": lit(0), "buckets": lit([0]), "strips": num_strips}
        return self._rank(
            self.vectors.withColumns(single_cell),
            select_valid_vectors(queries_df).withColumns(single_cell),
            k,
        )

    def tune_probes(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample: int = TUNING_QUERIES,
    ) -> int:
        """Return the minimum number of probes per table that reaches ``target_recall`` on up to ``sample`` queries."""
        sample_df = materialize(
            select_valid_vectors(queries_df).orderBy(xxhash64("vec_id")).limit(sample),
            "tuning-queries",
        )
        pairs = self.exact_search(sample_df, k).join(
            self.vectors.select("vec_id", "buckets"), "vec_id"
        )
        pairs = (
            pairs.join(sample_df.toDF("query_id", "query"), "query_id")
            .select("query", "buckets")
            .toArrow()
        )
        if not pairs.num_rows:
            return 1
        vectors = _fold_to_dimension(pairs["query"].combine_chunks(), self.dimension)
        neighbour_buckets = np.array(pairs["buckets"].to_pylist())[:, :, None]
        probes = 16
        while True:
            hits = (self.hashes.probe(vectors, probes) == neighbour_buckets).any(axis=1)
            meets_target = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= min(
                target_recall, 1
            )
            if meets_target.any():
                return int(meets_target.argmax()) + 1
            probes *= 4

    @property
    def _strip_rows(self) -> int:
        return min(STRIP_ROWS, _max_rows_for_bytes(STRIP_BYTES, self.dimension))

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest IDs per distinct vector. Duplicates tie, so no others can appear in a result.

        Duplicates are identified by a 128-bit digest, so finding the cutoff ID doesn't shuffle the vectors.
        """
        df = self.vectors.withColumn(
            "digest", array(*[xxhash64(lit(seed), "embedding") for seed in (1, 2)])
        )
        row_num = row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
        cutoffs_df = df.select(
            "digest", col("vec_id").alias("last"), row_num.alias("copy")
        ).filter(col("copy") == k + 1)
        df = lookup_join(
            df,
            _materialize_with_cleanup(
                cutoffs_df.drop("copy"), "last-contenders", self.size
            ),
            ["digest"],
        )
        return df.filter(col("vec_id") <= coalesce("last", "vec_id")).select(
            self.vectors.columns
        )

    def _search_tables(
        self,
        rows: DataFrame,
        queries_df: DataFrame,
        skewed_cells_df: DataFrame,
        tables: range,
        probes: int,
        k: int,
    ) -> DataFrame:
        """Return each query's top ``k`` within ``tables``. ``skewed_cells_df`` lists cells with multiple ``strips``."""
        rows = rows.withColumn(
            "bucket", explode(F.slice("buckets", tables.start + 1, len(tables)))
        )
        rows = rows.withColumns({"cell": _cell_id(), "buckets": array("bucket")})
        probe_schema = (
            StructType([*queries_df.schema])
            .add("cell", "long")
            .add(self.vectors.schema["buckets"])
        )
        probes_df = queries_df.mapInArrow(
            partial(_generate_probes, self.hashes, self.dimension, tables, probes),
            probe_schema,
        )
        return self._rank(
            *(
                lookup_join(df, skewed_cells_df, ["cell"]).fillna({"strips": 1})
                for df in (rows, probes_df)
            ),
            k,
        )

    def _rank(self, rows: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
        """Rank the ``rows`` in each query's ``buckets``. Both inputs need a ``cell`` and its ``strips`` count."""
        columns = ["cell", "strip", "is_query", "vec_id", "buckets", "embedding"]
        salt = pmod(xxhash64("vec_id"), "strips")
        all_salts = explode(sequence(lit(0), col("strips") - 1))
        rows = rows.withColumns({"strip": salt, "is_query": lit(False)}).select(columns)
        queries_df = queries_df.withColumns(
            {"strip": all_salts, "is_query": lit(True)}
        ).select(columns)
        partitioned_df = repartition_for_fanout(
            rows.union(queries_df), "cell", "strip"
        ).sortWithinPartitions("cell", "strip", "is_query")
        scored_df = partitioned_df.mapInArrow(
            partial(_rerank, k), "query_id long, vec_id long, score double"
        )
        return _materialize_with_cleanup(
            _rank_neighbours(scored_df, k), "ranked", self.size
        )


def compute_recall(found: DataFrame, ground_truth_df: DataFrame) -> float | None:
    """Return the fraction of ground-truth neighbours present in ``found``, or None if the ground truth is empty."""
    hits_df = found.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _materialize_with_cleanup(
    rows: DataFrame, label: str, about: int | None = None
) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label, about)


def _cell_id() -> Column:
    return expr(f"bucket div {BUCKETS_PER_CELL}")


def _rank_neighbours(found: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` matches, deduplicating those returned by multiple hash tables."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        found.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _assign_buckets(hashes: CrossPolytopeHash, dimension: int) -> Column:
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        chunk_size = _max_rows_for_bytes(_HASH_BATCH_BYTES, hashes.width)
        chunks = (
            embeddings[start : start + chunk_size]
            for start in range(0, len(embeddings), chunk_size)
        )
        buckets = np.concatenate(
            [hashes.probe(_fold_to_dimension(chunk, dimension)) for chunk in chunks]
        )
        return pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), len(hashes.tables)
        ).cast(pa.list_(pa.int64()))

    return arrow_udf(hash_embeddings, "array<long>")("embedding")


def _generate_probes(
    hashes: CrossPolytopeHash,
    dimension: int,
    tables: range,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``cell``, listing the ``buckets`` to probe in that cell."""
    chunk_size = _max_rows_for_bytes(_HASH_BATCH_BYTES, hashes.width * probes)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        buckets = np.sort(
            hashes.probe(
                _fold_to_dimension(chunk["embedding"], dimension), probes, tables
            ).reshape(len(chunk), -1)
        )
        starts = np.flatnonzero(np.diff(buckets // BUCKETS_PER_CELL, prepend=-1))
        cell_buckets = pa.ListArray.from_arrays(
            np.append(starts, buckets.size), buckets.ravel()
        )
        cells = pa.array(buckets.ravel()[starts] // BUCKETS_PER_CELL)
        yield chunk.take(starts // buckets.shape[1]).append_column(
            "cell", cells
        ).append_column("buckets", cell_buckets)


def _max_rows_for_bytes(size_in_bytes: int, width: int) -> int:
    return max(1, size_in_bytes // (8 * width))


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow or underflow when squaring.
    """
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(indices), length)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _fold_to_dimension(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Build a matrix of width ``dimension``, wrapping and summing extra components. No output row is all zero."""
    folded = np.empty((len(embeddings), dimension))
    for indices, matrix in _group_by_dimension(embeddings):
        padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % dimension)])
        folded[indices] = padded.reshape(len(indices), -1, dimension).sum(axis=1)
    folded[~np.square(folded).any(axis=1), 0] = 1
    return folded


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer one strip's indexed vectors at a time and score its queries, which must follow them in the input."""
    current_strip = None
    pending = []
    rows_by_bucket = {}
    for batch in batches:
        cell, strip, is_query = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:3]
        )
        starts = (
            np.flatnonzero(
                (np.diff(cell) != 0) | (np.diff(strip) != 0) | np.diff(is_query)
            )
            + 1
        )
        matches = []
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            if (cell[start], strip[start]) != current_strip:
                current_strip = (cell[start], strip[start])
                pending = []
                rows_by_bucket = {}
            if not is_query[start]:
                pending.append(batch[start:end])
                continue
            if pending:
                for bucket, rows in _group_by_bucket(pa.concat_batches(pending)):
                    rows_by_bucket.setdefault(bucket, []).append(rows)
                pending = []
            for bucket, queries in (
                _group_by_bucket(batch[start:end]) if rows_by_bucket else ()
            ):
                for rows in rows_by_bucket.get(bucket, ()):
                    matches.extend(_find_exact_neighbours(*queries, *rows, k))
        if matches:
            yield pa.record_batch(
                _select_top_k(*map(np.concatenate, zip(*matches)), k),
                ["query_id", "vec_id", "score"],
            )


def _group_by_bucket(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each bucket with the IDs and vectors of the rows that list it, once per distinct vector length."""
    for indices, vectors in _group_by_dimension(rows["embedding"]):
        ids = rows["vec_id"].to_numpy()[indices]
        bucket_lists = rows["buckets"].take(indices)
        buckets = bucket_lists.flatten().to_numpy()
        order = np.argsort(buckets)
        unique_buckets, starts = np.unique(buckets[order], return_index=True)
        row_indices = positions_in_groups(bucket_lists.value_lengths().to_numpy())[0][
            order
        ]
        for bucket, members in zip(
            unique_buckets.tolist(), np.split(row_indices, starts[1:])
        ):
            yield bucket, (ids[members], vectors[members])


def _find_exact_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's ``k`` nearest rows, including ties with the k-th, and their exact cosine similarities."""
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(rows, axis=1)
    kth = max(len(rows) - k, 0)
    shared_dim = min(queries.shape[1], rows.shape[1])
    queries = queries[:, :shared_dim]
    rows = rows[:, :shared_dim]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        not_self = query_ids[chunk, None] != ids
        approx_scores = np.where(
            not_self,
            queries[chunk] @ rows.T / np.outer(query_norms[chunk], norms),
            -np.inf,
        )
        query_idx, row_idx = np.nonzero(
            not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth)[:, kth, None] - _ROUNDING_TOLERANCE
            )
        )
        query_idx += start
        yield query_ids[query_idx], ids[row_idx], (
            queries[query_idx] * rows[row_idx]
        ).sum(axis=1) / (query_norms[query_idx] * norms[row_idx])


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((ids, -scores, query_ids))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    order = order[~is_duplicate]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return [query_ids[order], ids[order], scores[order]]
