"""Score documents with an unpruned n-gram language model trained on the corpus.

The model grows with the corpus, so no task holds all of it. Documents are grouped into blocks. Each block sends its
distinct n-grams and their local training counts to hash-range shards, which sum the counts and return the totals.
The block then builds and traverses only the part of the backoff automaton reachable from its texts.

An n-gram that occurs in most blocks would skew its shard with one row per block. A bounded number of the most frequent
n-grams therefore bypass the shards: they are aggregated per task, then globally, and the totals are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyfolio.llm.documents import doc_id, text_or_empty
from tallyfolio.llm.ngrams import BackoffAutomaton, TokenBlock, NgramLevel
from tallyfolio.llm.text_arrays import text_ranges
from tallyfolio.session import default_settings, get_shuffle_partitions
from tallyfolio.storage.scratch import materialize

# A block's automaton needs about 30 times the memory of its text. None of these sizes affects the scores.
BLOCK_BYTES = 3 << 20
SHARD_TOKENS = 1 << 20
TOKENS_PER_TASK = 1 << 23

# The number of frequent n-grams per length is roughly the number of blocks, clipped to these bounds.
COMMON_NGRAMS = (1 << 10, 1 << 21)
_FREQUENT_NGRAMS_PER_BLOCK = 1 << 15

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, tokens binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"

_SPARK_CONF = {
    # Each n-gram length causes by far the largest shuffle, whose files aren't needed once the totals are materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one block at a time, so larger Arrow batches are unnecessary.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Besides ``doc_id`` and ``training``, each row has:

    - ``n_tokens``, ``n_known`` (the number of those seen in training), and the corpus-wide ``train_tokens``;
    - ``base_score``, the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``, its log10 probability under the backoff model of n-grams up to ``order``, and its ``perplexity``.

    Null or empty text has only the end-of-text token, and long text is not truncated. Rows with null or duplicate IDs
    are included, and identical texts get identical scores. With no training text, all scores are 0. Words and n-grams
    are identified by 64-bit hashes. Training texts score much higher than others because the model has seen them.
    Empty input returns no rows, and extra columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts = docs.select(
        doc_id(),
        coalesce(training, lit(False)).alias("training"),
        text_or_empty().alias("text"),
    )
    blocks = texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks = _materialize_with_conf(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )
    stats = blocks.select("block", inline(arrays_zip("training", "lengths")))
    task_id = shiftright("block", 33)
    block_index = col("block") % (1 << 33)
    train_lengths = when(col("training"), col("lengths"))
    stats = stats.agg(
        F.sum("lengths"),
        F.sum(train_lengths),
        F.max(task_id) + 1,
        F.max(block_index) + 1,
    )
    total_tokens, train_tokens, n_tasks, blocks_per_task = (
        stat or 0 for stat in stats.first()
    )
    # Nearly consecutive IDs spread the blocks evenly across partitions, whereas hash partitioning would cause skew.
    blocks = blocks.withColumn(
        "block", (task_id * blocks_per_task + block_index).cast("int")
    )

    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_tokens / TOKENS_PER_TASK),
    )
    n_shards = n_partitions * max(
        1, math.ceil(total_tokens / SHARD_TOKENS / n_partitions)
    )
    partitioners = [
        _NgramPartitioner(n_shards, *frequent)
        for frequent in _find_frequent_ngrams(blocks, order, n_tasks * blocks_per_task)
    ]
    totals = [
        _lookup_corpus_counts(blocks, length, partitioner, n_partitions)
        for length, partitioner in enumerate(partitioners, 1)
    ]
    vocab_size = (totals[0].agg(F.sum("distinct")).first()[0] or 0) + np.count_nonzero(
        partitioners[0].common_counts
    )
    joined = blocks.repartitionById(n_partitions, "block")
    for length, counts in enumerate(totals, 1):
        counts = counts.select("block", col("counts").alias(f"counts_{length}"))
        joined = joined.join(
            counts.repartitionById(n_partitions, "block").hint("merge"), "block", "left"
        )
    scores = _materialize_with_conf(
        joined.mapInArrow(
            partial(_score, partitioners, train_tokens + vocab_size + 1), _SCORE_SCHEMA
        ),
        "scores",
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


class _NgramPartitioner(NamedTuple):
    """Assigns n-grams of one length to ``shards``, except the frequent ones in ``common``, which are precounted."""

    shards: int
    common: pd.Index
    common_counts: np.ndarray

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of keys not in ``common`` and their shard IDs, both in request and response order."""
        indices = np.flatnonzero(self.common.get_indexer(keys) < 0)
        packed = np.sort(
            ((keys[indices] >> 32) * self.shards >> 32).astype(np.int64) << 32 | indices
        )
        return packed & 0xFFFFFFFF, packed >> 32

    def totals(self, keys: np.ndarray, answers: Iterable[bytes]) -> np.ndarray:
        """Return the corpus-wide count of each key in a block, given the shard responses in ``answers``."""
        counts = np.append(self.common_counts, 0)[self.common.get_indexer(keys)]
        counts[self.of(keys)[0]] = _decode_varints(answers)
        return counts


def _find_frequent_ngrams(
    blocks: DataFrame, order: int, n_blocks: int
) -> list[tuple[pd.Index, np.ndarray]]:
    """Return, for each length, the keys of the most frequent n-grams and their exact counts in the training set.

    The n-grams are chosen from a small corpus-wide sample of blocks. The choice affects only where they are counted.
    """
    top_k = int(np.clip(n_blocks, *COMMON_NGRAMS))
    sampled_blocks = (
        blocks.select("block")
        .orderBy(xxhash64("block"))
        .take(4 + top_k // _FREQUENT_NGRAMS_PER_BLOCK)
    )
    sample = blocks.where(col("block").isin([row.block for row in sampled_blocks]))
    sample = sample.mapInArrow(
        partial(_top_ngrams_per_block, order, top_k), "length int, key long, uses long"
    )
    sample = materialize(
        sample.groupBy("length", "key").agg(F.sum("uses").alias("uses")),
        "common-ngrams",
    )
    top_by_length = (
        sample.where(col("length") == n).orderBy(desc("uses"), "key").limit(top_k)
        for n in range(order)
    )
    frequent_keys = [
        pd.Index(df.toArrow()["key"].to_numpy().view(np.uint64)) for df in top_by_length
    ]

    totals = blocks.mapInArrow(
        partial(_count_frequent_ngrams, frequent_keys),
        "length int, place long, uses long",
    )
    totals = _materialize_with_conf(
        totals.groupBy("length", "place").agg(F.sum("uses").alias("uses")),
        "common-counts",
    ).toArrow()
    counts = np.zeros((order, top_k), np.int64)
    counts[totals["length"].to_numpy(), totals["place"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return [
        (keys, key_counts[: len(keys)])
        for keys, key_counts in zip(frequent_keys, counts)
    ]


def _lookup_corpus_counts(
    blocks: DataFrame, length: int, routes: _NgramPartitioner, n_partitions: int
) -> DataFrame:
    """Return sharded n-gram ``counts`` per ``block``. ``distinct`` sums to the number of those n-grams seen in training."""
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, length, routes),
        "shard int, block int, keys binary, counts binary",
    )
    responses = requests.repartitionById(n_partitions, "shard").groupBy("shard")
    responses = responses.applyInArrow(
        _add_up, "shard int, block int, counts binary, distinct long"
    )
    counts_by_shard = sort_array(collect_list(struct("shard", "counts")))["counts"]
    totals = responses.repartitionById(n_partitions, "block").groupBy("block")
    totals = totals.agg(
        counts_by_shard.alias("counts"), F.sum("distinct").alias("distinct")
    )
    return _materialize_with_conf(totals, "ngram-counts")


def _materialize_with_conf(rows: DataFrame, label: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SPARK_CONF):
        return materialize(rows, label)


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_ranges(batch["text"], block_bytes):
            block, lengths = TokenBlock.of(batch["text"][start:end])
            doc_columns = (
                batch["doc_id"][start:end],
                batch["training"][start:end],
                pa.array(lengths),
            )
            columns = [
                pa.ListArray.from_arrays([0, end - start], values)
                for values in doc_columns
            ]
            tokens = zstandard.compress(
                _encode_varints(block.tokens, [0])[0].as_buffer(), 1
            )
            columns += [pa.array([block.vocabulary.tobytes()]), pa.array([tokens])]
            yield pa.record_batch(
                columns, ["doc_ids", "training", "lengths", "vocabulary", "tokens"]
            )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, TokenBlock]]:
    for batch in batches:
        for row in batch.to_struct_array():
            tokens = _decode_varints([zstandard.decompress(row["tokens"].as_buffer())])
            yield row, TokenBlock(
                np.frombuffer(row["vocabulary"].as_py(), np.uint64), tokens
            )


def _count_training_ngrams(row: pa.StructScalar, level: NgramLevel) -> np.ndarray:
    train_mask = np.repeat(
        row["training"].as_py(), row["lengths"].values.to_numpy()
    ) & (level.ending_at >= 0)
    return np.bincount(level.ending_at[train_mask], minlength=len(level.keys))


def _top_ngrams_per_block(
    order: int, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _decode_blocks(batches):
        for length, level in enumerate(block.levels(order)):
            counts = np.bincount(
                level.ending_at[level.ending_at >= 0], minlength=len(level.keys)
            )
            top_idx = np.argsort(-counts, kind="stable")[:most]
            columns = [
                np.full(len(top_idx), length, np.int32),
                level.keys[top_idx].view(np.int64),
                counts[top_idx],
            ]
            yield pa.record_batch(columns, ["length", "key", "uses"])


def _count_frequent_ngrams(
    common: Sequence[pd.Index], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(len(keys), np.int64) for keys in common]
    for row, block in _decode_blocks(batches):
        for level, keys, counts in zip(block.levels(len(common)), common, totals):
            indices = keys.get_indexer(level.keys)
            counts[indices[indices >= 0]] += _count_training_ngrams(row, level)[
                indices >= 0
            ]
    for length, counts in enumerate(totals):
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "length": np.full(len(indices), length, np.int32),
                "place": indices,
                "uses": counts[indices],
            }
        )


def _build_count_requests(
    length: int, routes: _NgramPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, block in _decode_blocks(batches):
        *_, level = block.levels(length)
        indices, shard_ids = routes.of(level.keys)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        keys = _to_binary_array(
            level.keys[indices].view(np.uint8), starts * level.keys.itemsize
        )
        counts = _encode_varints(_count_training_ngrams(row, level)[indices], starts)
        columns = [
            shard_ids[starts].astype(np.int32),
            pa.repeat(row["block"], len(starts)),
            keys,
            counts,
        ]
        yield pa.record_batch(columns, ["shard", "block", "keys", "counts"])


def _add_up(asked: pa.Table) -> pa.Table:
    """Sum a shard's counts and return each block's totals in request order, so the keys needn't be shuffled back."""
    keys = np.frombuffer(b"".join(asked["keys"].to_numpy()), np.uint64)
    sizes = pc.binary_length(asked["keys"]).to_numpy() // keys.itemsize
    ngram_ids, _ = pd.factorize(keys)
    totals = np.bincount(ngram_ids, _decode_varints(asked["counts"].to_numpy())).astype(
        np.int64
    )
    distinct = np.where(np.arange(len(asked)) == 0, np.count_nonzero(totals), 0)
    columns = [
        asked["shard"],
        asked["block"],
        _encode_varints(totals[ngram_ids], np.cumsum(sizes) - sizes),
        distinct,
    ]
    return pa.table(columns, ["shard", "block", "counts", "distinct"])


def _score(
    routes: list[_NgramPartitioner],
    add_one_total: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, block in _decode_blocks(batches):
        levels = list(block.levels(len(routes)))
        responses = [
            row[f"counts_{length}"].as_py() or []
            for length in range(1, len(routes) + 1)
        ]
        counts = [
            partitioner.totals(level.keys, response)
            for partitioner, level, response in zip(routes, levels, responses)
        ]
        lengths = row["lengths"].values.to_numpy()
        per_token = {
            "n_known": (counts[0] > 0).astype(np.int64)[block.tokens],
            "base_score": np.log10((counts[0] + 1) / add_one_total)[block.tokens],
            "score": BackoffAutomaton(levels, counts, add_one_total).traverse(
                block.tokens
            ),
        }
        sums = {
            name: np.add.reduceat(values, np.cumsum(lengths) - lengths)
            for name, values in per_token.items()
        }
        doc_columns = {
            "doc_id": row["doc_ids"].values,
            "training": row["training"].values,
            "n_tokens": lengths,
        }
        yield pa.record_batch(doc_columns | sums)


def _to_binary_array(content: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer at ``starts`` into an Arrow binary array, without copying."""
    offsets = np.append(starts, len(content)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    )


def _encode_varints(values: np.ndarray, starts: Sequence[int]) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, split at ``starts``. Most counts fit in a single byte."""
    offsets = np.append(
        0,
        np.cumsum(1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")),
    )
    buffer = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while values.size:
        has_more = values > 0x7F
        buffer[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(buffer, offsets[starts])


def _decode_varints(chunks: Iterable[bytes]) -> np.ndarray:
    buffer = np.frombuffer(b"".join(chunks), np.uint8)
    positions = np.flatnonzero(buffer <= 0x7F)
    values = buffer[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while (continued := np.flatnonzero(buffer[positions - 1] > 0x7F)).size:
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | buffer[positions] & 0x7F
    return values
