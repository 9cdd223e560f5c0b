"""Detect near-duplicate documents with SimHash, joining on single-wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. The two values of that segment are equal, or become equal when that bit is masked by a wildcard. An
equi-join on these variants therefore finds every matching pair, with much longer join keys than exact matching on
``d + 1`` segments.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from tallyfolio.llm.documents import document_key, text_or_empty
from tallyfolio.llm.text_arrays import (
    split_ranges_by_size,
    map_texts,
    positions_in_groups,
    split_words,
)
from tallyfolio.operators.graphs import connected_components
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Fingerprints sharing a segment are salted into sub-buckets (strips) of about this size, so no task holds them all.
STRIP_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1 << 15


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute and materialize the ``key`` and 64-bit ``fingerprint`` (a long) of each row of ``docs``.

    Shingles are space-joined n-grams of ``shingle_words`` words with ASCII letters lowercased; duplicates are counted.
    A shorter text is a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64
    hashes, seeded with ``HASH_SEED``. A text with no words has fingerprint 0.
    """
    simhash = map_texts(
        partial(_compute_simhashes, shingle_words), "long", text_or_empty()
    )
    return materialize(
        docs.select(document_key(), simhash.alias("fingerprint")), "fingerprints"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    row's connected component, including its own. Null and empty texts have fingerprint 0 and are linked as usual. Long
    texts are not truncated. Rows with duplicate ids are each grouped by their own text. ``component_id`` is null only
    if every id in the group is null. Empty input returns no rows, and other input columns are ignored.
    """
    hashed = fingerprints(docs, shingle_words)
    grouped = lookup_join(
        hashed, _find_representatives(hashed, max_distance), ["fingerprint"], "inner"
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum id, from each group in ``near_duplicate_groups``."""
    representatives = _find_representatives(
        fingerprints(docs, shingle_words), max_distance
    )
    keep_keys = representatives.filter(col("first") == col("leader")).select(
        "leader.key"
    )
    keyed = docs.select(struct("*").alias("row"), document_key())
    # Spark drops most duplicate rows before the shuffle, and the join reuses that shuffle.
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed.withColumn("repeat", row_num)
        .filter("repeat = 1")
        .join(keep_keys, "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, strip_size: int = STRIP_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``distinct_df`` must hold distinct ``fingerprint`` values. Variants are generated from distinct segment values, so
    all fingerprints that share a segment join as one row. Each task reduces its verified pairs to a spanning forest,
    so a large cluster of near duplicates is never emitted as all of its pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    n_segments = max_distance // 2 + 1
    segments = distinct_df.select("fingerprint", inline(_split_fingerprint(n_segments)))
    buckets = segments.groupBy("low", "high", "value").count()
    buckets = buckets.withColumn("strips", ceil(col("count") / strip_size).cast("int"))
    buckets = materialize(buckets, "segments", about=n_segments * distinct_df.count())

    skewed_buckets = buckets.filter(col("strips") > 1).select("low", "value", "strips")
    salt = (
        pmod(xxhash64("fingerprint"), coalesce("strips", lit(1)))
        .cast("int")
        .alias("strip")
    )
    strips = lookup_join(segments, skewed_buckets, ["low", "value"]).groupBy(
        "low", "value", salt
    )
    strips = strips.agg(collect_list("fingerprint").alias("members"))

    pairs = _match_segment_values(buckets)
    for side in ("1", "2"):
        join_keys = ["low", f"value_{side}", f"strip_{side}"]
        pairs = pairs.withColumn(
            f"strip_{side}", explode(sequence(lit(0), col(f"strips_{side}") - 1))
        )
        pairs = repartition_for_fanout(pairs, *join_keys).join(
            strips.toDF(*join_keys, f"members_{side}"), join_keys
        )
    pairs = pairs.filter(
        (col("value_1") != col("value_2")) | (col("strip_1") <= col("strip_2"))
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_build_verified_forest(*batch.columns, max_distance)),
                ["node", "other"],
            )

    return pairs.select("members_1", "members_2").mapInArrow(
        verify_pairs, "node long, other long"
    )


def _find_representatives(fingerprint_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's ``first`` document and its component's representative (``leader``)."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    n_rows = fingerprint_df.count()
    distinct_df = fingerprint_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_df = materialize(distinct_df, "distinct-prints", about=n_rows)
    components = connected_components(link_fingerprints(distinct_df, max_distance))
    linked = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = materialize(linked, "linked", about=n_rows)
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    leaders = lookup_join(linked, leaders, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    return distinct_df.join(leaders, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _split_fingerprint(n_segments: int) -> Column:
    """Split the fingerprint into segments, where ``value`` holds bits ``low`` to ``high``, masked but not shifted."""
    segments = []
    for low, end in pairwise(
        FINGERPRINT_BITS * index // n_segments for index in range(n_segments + 1)
    ):
        mask = lit(int(np.uint64((1 << end) - (1 << low)).view(np.int64))).cast("long")
        value = col("fingerprint").bitwiseAND(mask)
        segments.append(
            struct(
                lit(low).alias("low"), lit(end - 1).alias("high"), value.alias("value")
            )
        )
    return array(*segments)


def _match_segment_values(buckets: DataFrame) -> DataFrame:
    """Return the unique pairs of values in each segment that share a variant.

    A variant is a wildcard position plus the remaining bits. Two values share it if one has 0 at that position and the
    other has 1, so these form the two sides of the join. A value always matches itself, so self-pairs need no join.
    """
    variants = buckets.withColumn("wildcard", explode(sequence("low", "high")))
    wildcard_bit = expr("value & shiftleft(1L, wildcard)")
    variant_key = [
        col("wildcard"),
        col("value").bitwiseXOR(wildcard_bit).alias("value_1"),
    ]
    zeros = variants.filter(wildcard_bit == 0).select(
        *variant_key, col("strips").alias("strips_1"), "low"
    )
    ones = variants.filter(wildcard_bit != 0).select(
        *variant_key, col("strips").alias("strips_2")
    )
    pairs = zeros.join(ones.hint("merge"), ["wildcard", "value_1"])
    pairs = pairs.selectExpr(
        "low",
        "value_1",
        "value_1 | shiftleft(1L, wildcard) AS value_2",
        "strips_1",
        "strips_2",
    )
    return pairs.union(
        buckets.filter(col("count") > 1).select(
            "low", "value", "value", "strips", "strips"
        )
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash. Words are space-terminated in one buffer, so every shingle is a slice of it."""
    words, text_indices = split_words(pc.ascii_lower(texts).cast(pa.string()))
    delimited = pc.binary_join_element_wise(words, "", " ")
    buffer = delimited.buffers()[2].to_pybytes()
    offsets = np.append(0, np.cumsum(pc.binary_length(delimited)))
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for row, first_word in enumerate((np.cumsum(n_words) - n_words).tolist()):
        starts = offsets[first_word : first_word + n_shingles[row]]
        ends = offsets[first_word + min(shingle_words, n_words[row]) :]
        for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _HASH_BATCH_SIZE, len(starts)))
            spans = zip(starts[batch].tolist(), (ends[batch] - 1).tolist())
            hashes = b"".join(
                [xxh64_digest(buffer[start:end], HASH_SEED) for start, end in spans]
            )
            bit_counts[row] += (
                np.unpackbits(np.frombuffer(hashes, np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None]).view(">i8").astype(np.int64)
    )


def _build_verified_forest(
    left: pa.Array, right: pa.Array, max_distance: int
) -> np.ndarray:
    """Compare all pairs across each row's two strips and return a spanning forest of the matches as a 2 x N array."""
    left_offsets = left.offsets.to_numpy()
    right_offsets = right.offsets.to_numpy()
    right_sizes = np.diff(right_offsets).astype(np.int64)
    pair_counts = np.diff(left_offsets) * right_sizes
    forest = np.empty((2, 0), np.int64)
    for start, end in split_ranges_by_size(pair_counts, _COMPARISON_BATCH_SIZE):
        row, pair_index = positions_in_groups(pair_counts[start:end])
        left_index, right_index = np.divmod(pair_index, right_sizes[start + row])
        left_hashes = left.values.to_numpy()[left_offsets[start + row] + left_index]
        right_hashes = right.values.to_numpy()[right_offsets[start + row] + right_index]
        is_match = (
            np.bitwise_count((left_hashes ^ right_hashes).view(np.uint64))
            <= max_distance
        )
        forest = _to_star_edges(
            np.hstack([forest, [left_hashes[is_match], right_hashes[is_match]]])
        )
    return forest


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's minimum node, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
