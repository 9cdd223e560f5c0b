"""Detect and collapse periodic runs of repeated words, which are common in spam and generated text.

A run is a maximal span of words that repeats with a minimal ``period``. Its last repeat may be partial. For any
period, the run contains an aligned block that recurs one period later, and whose length is a power of two proportional
to the period. Each such block is therefore searched for in the adjacent window, and the match distances are the only
candidate periods.

Texts are processed within their input partitions, so no shuffle is needed. Runtime is near-linear in text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, struct, when

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.llm.documents import WHITE_SPACE, text_or_empty
from tallyfolio.llm.substring_index import SubstringIndex
from tallyfolio.llm.text_arrays import map_texts, positions_in_groups, split_words

MIN_REPEATS = 4
MIN_WORDS = 6

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse every run in ``docs`` to its first period, and add a ``runs`` column listing the runs found.

    A run must have at least ``min_words`` words and ``min_repeats`` full periods. Each is described by its ``start``
    (zero-based word index), ``length`` and ``period``, and runs are sorted by start and then by period. They may
    overlap and nest. A word is removed, along with its preceding whitespace, if it lies past the first period of any run.

    Texts without runs, including null and empty ones, are unchanged. Long texts are searched in full, using about
    200 bytes per word. Rows are processed independently, so null ids and duplicate rows need no special handling. Empty
    input produces empty output. Other columns pass through, and an existing ``runs`` column is replaced.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two repeats.")
    rows = docs.drop("runs").select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    rows = with_expensive_columns(
        rows,
        {
            "found": map_texts(
                partial(_collapse_batch, min_repeats, min_words),
                _RESULT_SCHEMA,
                col("text"),
            )
        },
    )
    row = col("row").withField("text", coalesce("found.collapsed", "row.text"))
    return rows.select(row.alias("row"), "found.runs").select("row.*", "runs")


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the most repeats, compared as exact fractions, or null if ``runs`` is empty."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in ``symbols``, which must begin and end with unique sentinels."""
    index = SubstringIndex(symbols)
    run_batches = [np.empty((3, 0), np.int64)]
    for block, period in _find_candidates(index, min_repeats):
        start = block - index.common_before(block, block + period)
        length = block + period + index.common_after(block, block + period) - start
        long_enough = length >= np.maximum(min_length, min_repeats * period)
        run_batches.append(
            _deduplicate_runs(np.stack([start, length, period])[:, long_enough])
        )
    runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_candidates(
    index: SubstringIndex, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block start positions and their candidate periods (the distances at which the blocks recur).

    All but the last period of a run recurs one period later, and any ``2 * width - 1`` consecutive symbols contain an
    aligned block. Each period is therefore searched using the widest block that its runs are guaranteed to contain.
    """
    for level in range(len(index.names)):
        width = 1 << level
        periods = range(
            *(math.ceil((span * width - 1) / (min_repeats - 1)) for span in (2, 4))
        )
        for window in (
            periods[offset : offset + width] for offset in range(0, len(periods), width)
        ):
            blocks, (first, step, count) = index.block_occurrences(level, window)
            # Skip arithmetic progressions that extend back to the block: they only hold multiples of a shorter period.
            short_step = np.flatnonzero((count > 1) & (step < first))
            match_length = index.common_after(
                blocks[short_step], blocks[short_step] + step[short_step]
            )
            count[short_step[match_length >= first[short_step] + width]] = 0
            block_idx, occurrence_idx = positions_in_groups(count)
            yield blocks[block_idx], first[block_idx] + occurrence_idx * step[block_idx]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period. A run is found per block and at multiples of its period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _collapse_batch(min_repeats: int, min_words: int, texts: pa.Array) -> pa.Array:
    """Collapse a batch of texts as one sequence, with disjoint symbols per text and unique negative separators."""
    words, text_idx = split_words(texts)
    words = words.dictionary_encode()
    symbols = -1 - np.arange(len(words) + len(texts) + 1)
    symbols[np.arange(len(words)) + text_idx + 1] = (
        text_idx * len(words.dictionary) + words.indices.to_numpy()
    )
    start, length, period = find_runs(symbols, min_repeats, min_words)

    text_starts = np.flatnonzero(symbols < 0) + 1
    run_offsets = np.searchsorted(start, text_starts)
    drop_starts, drop_ends = (
        np.bincount(positions, minlength=len(symbols))
        for positions in (start + period, start + length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends) == 0
    collapsed = [None] * len(texts)
    for row in np.flatnonzero(np.diff(run_offsets)).tolist():
        collapsed[row] = _select_words(
            texts[row], keep_mask[text_starts[row] : text_starts[row + 1]]
        )
    start = start - np.repeat(text_starts[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    fields = [
        pa.ListArray.from_arrays(run_offsets, runs),
        pa.array(collapsed, pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])


def _select_words(text: pa.Scalar, keep_mask: np.ndarray) -> bytes:
    """Split a text after each word and keep the segments in ``keep_mask``. The last segment is trailing whitespace."""
    content = np.frombuffer(text.as_buffer(), np.uint8)
    is_space = np.append(_IS_SPACE[content], True)
    word_ends = np.flatnonzero(~is_space[:-1] & is_space[1:]) + 1
    return content[
        np.repeat(keep_mask, np.diff(word_ends, prepend=0, append=len(content)))
    ].tobytes()
