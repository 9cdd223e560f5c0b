"""Test periodic run detection and the substring index against brute force. The repetitive texts are synthetic."""

from __future__ import annotations

import hashlib
import time
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfolio.llm.periodic_runs import collapse_runs, find_runs
from tallyfolio.llm.queries import summarize_runs
from tallyfolio.llm.substring_index import NOT_FOUND, SubstringIndex, WaveletTree
from tests.compare import get_executed_plan
from tests.llm.corpus import collect_and_check_passthrough, table, to_tuples, words

# Generate nested and overlapping runs: repeat short units over a small alphabet, then optionally repeat the result.
REPEAT_UNITS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)),
    max_size=6,
)
PERIODIC_SEQUENCES = st.builds(
    lambda units, repeats: [x for unit, n in units for x in unit * n] * repeats,
    REPEAT_UNITS,
    st.integers(1, 5),
)


def reference_runs(
    items: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by checking every candidate period at every position."""
    symbol_ids = np.unique(np.array(items, object), return_inverse=True)[1].astype(
        np.int32
    )
    period_by_span = {}
    for period in range(1, len(items) // min_repeats + 1):
        if (symbol_ids[period::period] == symbol_ids[:-period:period]).any():
            boundaries = np.flatnonzero(
                np.diff(
                    symbol_ids[period:] == symbol_ids[:-period],
                    prepend=False,
                    append=False,
                )
            )
            starts = boundaries[::2]
            lengths = boundaries[1::2] - boundaries[::2] + period
            is_long_enough = lengths >= max(min_length, min_repeats * period)
            for span in zip(
                starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
            ):
                period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_words: list[str]) -> tuple:
    runs = reference_runs(doc_words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    hash_inputs = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(
            word for i, word in enumerate(doc_words) if i not in dropped_positions
        ),
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


def compute_runs(
    items: list[int], min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    runs = find_runs(np.array([-1, *items, -2]), min_repeats, min_length)
    return [(start - 1, length, period) for start, length, period in runs.T.tolist()]


@given(st.lists(st.integers(0, 300), min_size=1, max_size=200), st.randoms())
@settings(deadline=None)
def test_wavelet_tree_finds_range_successors(values, rng):
    range_queries = [
        (*sorted(rng.choices(range(len(values) + 1), k=2)), rng.randint(0, 600))
        for _ in range(20)
    ]
    expected = [
        min((v for v in values[low:high] if v >= bound), default=NOT_FOUND)
        for low, high, bound in range_queries
    ]
    assert (
        WaveletTree(np.array(values)).successor(*np.array(range_queries).T).tolist()
        == expected
    )


@given(PERIODIC_SEQUENCES, st.integers(1, 20))
@settings(deadline=None)
def test_block_occurrences_in_window_form_arithmetic_progression(items, min_distance):
    text = [-1, *items, -2]
    index = SubstringIndex(np.array(text))
    assert index.suffixes.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    for level in range(len(index.names)):
        width = 1 << level
        window = range(min_distance, min_distance + width)
        starts, progressions = index.block_occurrences(level, window)
        actual = {
            (pos, first + n * step)
            for pos, first, step, count in zip(starts, *progressions)
            for n in range(count)
        }
        block_starts = range(0, len(text), width)
        assert actual == {
            (pos, d)
            for pos in block_starts
            for d in window
            if text[pos : pos + width] == text[pos + d :][:width]
        }


@given(PERIODIC_SEQUENCES, st.integers(2, 7), st.integers(1, 12))
@settings(deadline=None, max_examples=400)
def test_runs_match_brute_force(items, min_repeats, min_length):
    assert compute_runs(items, min_repeats, min_length) == reference_runs(
        items, min_repeats, min_length
    )


def test_finds_run_of_exactly_four_periods_at_every_alignment():
    rng = Random(0)
    for period in [*range(2, 24), 85, 86, 171]:
        items = []
        for i in range(70):
            unit = [3 * i + rng.randrange(3) for _ in range(period)]
            items += [
                *range(-10 - len(items), -10 - len(items) - rng.randint(1, period), -1),
                *unit * 4,
            ]
            items += [-10 - len(items), *(unit * 4)[:-1]]
        assert compute_runs(items) == reference_runs(items)


def test_runs_in_self_similar_sequences_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for items in (
        fibonacci,
        ([0] * 300 + [1]) * 5 + [0] * 700,
        (([0] * 4 + [1]) * 4 + [2]) * 40,
    ):
        for min_repeats in (2, 3, 4):
            assert compute_runs(items, min_repeats) == reference_runs(
                items, min_repeats
            )


def test_finds_very_long_runs_within_time_limit():
    start_time = time.process_time()
    assert compute_runs([0] * 300_000) == [(0, 300_000, 1)]
    assert compute_runs([*range(70_001)] * 4) == [(0, 280_004, 70_001)]
    assert len(compute_runs(([0] * 50_000 + [1]) * 5)) == 6
    assert time.process_time() - start_time < 60


def test_summaries_match_brute_force(spark, corpus):
    result_df = summarize_runs(spark.read.parquet(f"{corpus.folder}/documents.parquet"))
    expected = [
        (doc_id, *reference_summary(words(text))) for doc_id, text, _ in corpus.rows
    ]
    assert Counter(to_tuples(result_df)) == Counter(expected)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_collapse_runs_preserves_whitespace_and_document_boundaries(
    spark, tiny_batches
):
    expected_by_input = {
        "Title\n\nbuy now buy now\nbuy now buy now buy\tthe end\n": "Title\n\nbuy now\tthe end\n",
        " ñ ñ ñ ñ ñ ñ": " ñ",
        "ñ ñ ñ ñ ñ": "ñ ñ ñ ñ ñ",
        "ñ ñ ñ Ñ ñ ñ ": "ñ ñ ñ Ñ ñ ñ ",
        "a a a a a a b " * 4: "a b ",
        "": "",
        None: None,
    }
    result_df = collapse_runs(
        table(spark, enumerate([*expected_by_input] * 3))
        .coalesce(1)
        .selectExpr("*", "1 AS runs")
    )
    assert collect_and_check_passthrough(result_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values()] * 3)
    )
    assert result_df.first().runs == [(1, 9, 2)]


def test_selects_run_by_exact_exponent_and_breaks_ties_by_start(spark):
    def make_periodic_text(prefix: str, period: int, length: int) -> str:
        return " ".join(f"{prefix}{i % period}" for i in range(length))

    rows = [
        (
            1,
            f"{make_periodic_text('a', 1500, 6001)} {make_periodic_text('b', 1499, 5997)}",
        ),
        (2, f"{make_periodic_text('a', 3, 15)} {make_periodic_text('b', 2, 10)}"),
    ]
    actual = to_tuples(
        summarize_runs(table(spark, rows)),
        "doc_id",
        "n_runs",
        "start",
        "period",
        "exponent_milli",
    )
    assert sorted(actual) == [(1, 2, 6001, 1499, 4000), (2, 2, 0, 3, 5000)]


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="two repeats"):
        collapse_runs(table(spark, []), min_repeats=1)
