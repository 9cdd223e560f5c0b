"""Test the backoff automaton against a recursive reference implementation of its probabilities."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyfolio.llm import language_model, queries
from tallyfolio.llm.language_model import score_documents
from tallyfolio.llm.ngrams import BackoffAutomaton, TokenBlock, backoff_mass
from tests.llm.corpus import lower_ascii, generate_text, table, to_tuples, words

END_TOKEN = ""
METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Return ``doc_id`` and the expected ``METRIC_COLUMNS`` for each (doc_id, text, is_training) row."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *words(lower_ascii(text)), END_TOKEN)
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + len(unigram_counts) + 1)
        mass = backoff_mass(counts[ngram[:-1]])
        return (counts[ngram] + mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + mass
        )

    training_ngrams = (
        ngram
        for _, text, is_training in rows
        if is_training
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total, scores = sum(unigram_counts), []
    for doc_id, text, _ in rows:
        ngrams = extract_ngrams(text)
        base_score, score = (
            sum(math.log10(probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        scores.append(
            (
                doc_id,
                len(ngrams),
                sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
                total,
                base_score,
                score,
            )
        )
    return scores


def assert_same_scores(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[1:]))
        for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose(
        [row[4:] for row in actual],
        [row[4:] for row in expected],
        rtol=1e-10,
        atol=1e-10,
    )


def test_scores_match_recursive_reference(spark, corpus):
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, *_ in corpus.rows
    }
    actual = queries.language_model_scores(spark, corpus.folder).toArrow()
    expected = reference_scores(
        [(doc_id, text, not held_out[doc_id]) for doc_id, text, _ in corpus.rows], 3
    )
    assert dict(to_tuples(actual, "doc_id", "held_out")) == held_out
    assert_same_scores(to_tuples(actual, "doc_id", *METRIC_COLUMNS), expected)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_small_blocks_match_reference_for_each_ngram_order(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "COMMON_NGRAMS", (2, 2))
    rng = Random(order)
    rows = [
        (doc_id, " ".join(rng.choices("aAbcd", k=rng.randrange(12))), doc_id % 4 > 0)
        for doc_id in range(80)
    ]
    rows += [(100 + i, None, True) for i in range(1, 4)]
    docs = table(spark, [row[:2] for row in rows])
    actual = score_documents(docs, col("doc_id") % 4 > 0, order, block_bytes=10)
    assert_same_scores(
        to_tuples(actual, "doc_id", *METRIC_COLUMNS), reference_scores(rows, order)
    )


def test_word_shared_by_all_blocks_does_not_skew_shards(spark, monkeypatch):
    original_add_up = language_model._add_up

    def add_up_with_size_check(shard_rows: pa.Table) -> pa.Table:
        if len(shard_rows) > 300:
            raise AssertionError(f"One shard got rows from {len(shard_rows)} blocks.")
        return original_add_up(shard_rows)

    monkeypatch.setattr(language_model, "_add_up", add_up_with_size_check)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    rows = [(doc_id, f"the own{doc_id}", True) for doc_id in range(2000)]
    actual = score_documents(
        table(spark, [row[:2] for row in rows]), lit(True), block_bytes=1
    )
    assert_same_scores(
        to_tuples(actual, "doc_id", *METRIC_COLUMNS), reference_scores(rows, 3)
    )


def test_scores_are_zero_without_training_data(spark):
    actual = score_documents(
        table(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    assert sorted(to_tuples(actual, *METRIC_COLUMNS)) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]


def test_probabilities_sum_to_one_in_every_arc_target_state():
    block, lengths = TokenBlock.of(
        pa.array([generate_text(1, 40), "ka lo ka lo mi", "", "unseen ka"])
    )
    training_mask = np.repeat([True, True, True, False], lengths)
    levels = list(block.levels(3))
    counts = [
        np.bincount(
            level.ending_at[training_mask & (level.ending_at >= 0)],
            minlength=len(level.keys),
        )
        for level in levels
    ]
    automaton = BackoffAutomaton(
        levels, counts, training_mask.sum() + np.count_nonzero(counts[0]) + 1
    )
    word_ids = np.arange(automaton.words)
    for state in np.union1d(automaton.arc_target, automaton.failure_target):
        _, log_probs = automaton.step(np.full(automaton.words, state), word_ids)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, large_dir):
    held_out = queries.language_model_scores(spark, large_dir).filter("held_out")
    base_score, score, win_rate = held_out.selectExpr(
        "sum(base_score)", "sum(score)", "avg(int(score > base_score))"
    ).first()
    assert score > base_score and win_rate > 0.5
