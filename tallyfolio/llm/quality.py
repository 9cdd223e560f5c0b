"""Text quality rules, with per-document results stored in a ledger table of failure bitmasks.

Each text is scanned once to compute its metrics and set a bit for every rule it fails. A policy is just a mask over
those bits, so evaluating another policy or measuring a rule's impact reads the ledger instead of the corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.llm.documents import document_key, text_or_empty, join_sparse_decisions
from tallyfolio.llm.text_arrays import map_texts, split_words
from tallyfolio.storage.files import read_table
from tallyfolio.storage.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

METRIC_NAMES = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by an n-gram that occurs more than once in the text
    "n_lines",  # non-blank lines
    "n_letter_words",  # words containing a letter in any script
    "n_letters",  # ASCII letters plus all non-ASCII code points
    "n_capitals",
    "n_digits",
)

# Failure condition for each rule. Bits are assigned by position, so only append rules to keep stored ledgers valid.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words AND n_symbols > 2",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 1",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_real_words": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return a ledger row's failure bits under this policy. The query fails if the ledger predates one of its rules."""
        has_all_rules = col("evaluated_rules").bitwiseAND(self.mask) == self.mask
        stale_ledger_error = raise_error(
            lit(f"The ledger lacks rules of policy {self.version}; build it again.")
        )
        return when(has_all_rules, col("failed_rules").bitwiseAND(self.mask)).otherwise(
            stale_ledger_error
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = Policy(1, ("too_short", "repetitive"))
LAYOUT_POLICY = Policy(
    2, (*BASE_POLICY.rules, "symbol_heavy", "repeated_lines", "odd_word_length")
)
CURRENT_POLICY = Policy(
    3, (*LAYOUT_POLICY.rules, "few_real_words", "shouting", "mostly_digits")
)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a ledger with one row per input row: ``doc_id``, ``digest``, the metrics and the rule bitmasks.

    The ledger is written to ``path``, which must not exist yet, or to scratch storage by default. A null or empty text
    has all-zero metrics and fails only ``too_short``. Texts are never truncated. Rows are evaluated independently, so
    null ids and duplicate rows need no special handling, and empty input produces an empty ledger. A metric exactly at
    its threshold passes. Other columns are ignored.
    """
    ledger = _evaluate_rules(docs, document_key()).select("key.*", "*").drop("key")
    if path is None:
        return materialize(ledger, "quality-ledger")
    ledger.write.parquet(path)
    return read_table(docs.sparkSession, ledger.schema, path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline, so no shuffle is needed."""
    return (
        _evaluate_rules(docs, struct("*").alias("row"))
        .where(policy.keeps())
        .select("row.*")
    )


def filter_by_ledger(
    docs: DataFrame, ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Filter like ``filter_by_policy``, but use the stored ``ledger`` to avoid recomputing metrics."""
    rejected_keys = ledger.where(~policy.keeps()).select(
        struct("doc_id", "digest").alias("key")
    )
    return join_sparse_decisions(
        docs, document_key(), materialize(rejected_keys, "rejected"), "left_anti"
    ).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of each rule in the policy. An empty ledger produces no rows.

    ``failing`` counts the documents that fail the rule. ``regained`` and ``regained_words`` count the documents and
    words that fail only this rule and would be kept without it. ``overlaps`` is the bitmask of other rules failed by
    any failing document, and ``implies`` of those failed by all of them; both are null if no document fails the rule.
    """
    counts_by_mask = ledger.groupBy(policy.violations().alias("bits")).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in policy.rules
    ]
    bits, bit = col("bits"), col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    is_only_failure = bits == bit
    other_failures = when(fails_rule, bits.bitwiseXOR(bit))
    return (
        counts_by_mask.select("*", inline(array(*rules)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "regained"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_or(other_failures).alias("overlaps"),
            bit_and(other_failures).alias("implies"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    grouped = ledger.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return grouped.agg(count("*").alias("documents"), F.sum("n_words").alias("words"))


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = map_texts(
        _compute_metrics,
        ", ".join(f"{name} long" for name in METRIC_NAMES),
        col("text"),
    )
    rows = with_expensive_columns(
        docs.select(passthrough_col, text_or_empty().alias("text")),
        {"measured": metrics},
    )
    bits = [
        when(expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    return rows.select(rows.columns[0], "measured.*").withColumns(
        {
            "failed_rules": reduce(lambda a, b: a.bitwiseOR(b), bits),
            "evaluated_rules": lit(sum(RULE_BITS.values())),
        }
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    def count_chars(chars: str) -> np.ndarray:
        return byte_counts[:, list(chars.encode())].sum(axis=1)

    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts
        ]
    )
    non_ascii_counts = byte_counts[:, 0xC0:].sum(axis=1)
    words, word_text_idx = split_words(texts)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_text_idx, is_duplicate_line = _flag_duplicate_lines(texts)
    metrics = {
        "n_words": count_per_text(word_text_idx),
        "word_chars": byte_counts[:, :0x80].sum(axis=1)
        + non_ascii_counts
        - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": count_per_text(line_text_idx[is_duplicate_line]),
        "n_repeat_words": count_per_text(
            word_text_idx[_flag_repeated_windows(word_ids, word_text_idx)]
        ),
        "n_lines": count_per_text(line_text_idx),
        "n_letter_words": count_per_text(word_text_idx[has_letter[word_ids]]),
        "n_letters": count_chars(string.ascii_letters) + non_ascii_counts,
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_NAMES], METRIC_NAMES
    )


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each non-blank line, return the index of its text and whether it duplicates an earlier line of that text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    return text_idx, pd.Index(text_idx * len(line_ids) + line_ids).duplicated()


def _flag_repeated_windows(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag words covered by a repeated n-gram. N-grams get collision-free ids by factorizing one word at a time."""
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    window_ids = text_idx[:n_windows]
    for offset in range(REPEAT_WINDOW):
        window_ids = pd.factorize(
            window_ids * len(word_ids) + word_ids[offset : offset + n_windows]
        )[0]
    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[REPEAT_WINDOW - 1 :])
    starts = starts[np.bincount(window_ids[starts])[window_ids[starts]] > 1]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
