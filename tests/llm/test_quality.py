"""Tests for the quality ledger against hand-computed cases and the reference SQL."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, col

from tallyfolio.llm import quality, queries, sql
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import (
    make_edge_case_rows,
    collect_and_check_passthrough,
    generate_text,
    table,
    to_tuples,
    words,
)

# Synthetic low-quality texts, each mapped to the rules it fails.
LOW_QUALITY_CASES = {
    "far too few words": {"too_short"},
    "buy it now " * 20: {"repetitive"},
    generate_text(1).replace(" ", "## "): {"symbol_heavy"},
    "\n".join(f"{line}\nHome" for line in generate_text(2).splitlines()): {
        "repeated_lines"
    },
    " ".join(word * 5 for word in generate_text(3).split()): {"odd_word_length"},
    generate_text(4).replace(" ", " -- "): {"few_real_words"},
    generate_text(5).upper(): {"shouting"},
    " ".join(f"x{i:06d}" for i in range(30)): {"mostly_digits"},
    generate_text(6).replace(" ", " | "): {"symbol_heavy", "few_real_words"},
    generate_text(7): set(),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(table(spark, enumerate(LOW_QUALITY_CASES)))


def reference_verdict(text: str) -> tuple:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n, chars, symbols = (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
    )
    dup_lines = len(lines) - len(set(lines))
    base_failed = n < 10 or 5 * repeated_words > n
    letters, capitals, digits = (
        len(re.findall(pattern, text))
        for pattern in (r"[A-Za-z]|[^\0-\x7f]", "[A-Z]", "[0-9]")
    )
    rule_failures = [
        base_failed,
        symbols > max(2, n / 10),
        10 * dup_lines > max(10, 3 * len(lines)),
        not 2 * n <= chars <= 12 * n,
        5 * sum(any(map(str.isalpha, token)) for token in tokens) < 3 * n,
        2 * capitals > letters,
        2 * digits > chars,
    ]
    return (
        n,
        chars,
        symbols,
        dup_lines,
        repeated_words,
        base_failed,
        not any(rule_failures),
    )


def test_verdicts_match_sql_and_python_reference(spark, corpus):
    actual = queries.quality_verdicts(spark, corpus.folder).toArrow()
    assert_same_rows(
        actual, run_sql(corpus.folder, sql.QUALITY_VERDICTS, ["documents"])
    )
    expected = Counter(
        (doc_id, *reference_verdict(text or "")) for doc_id, text, _ in corpus.rows
    )
    assert Counter(row[:8] for row in to_tuples(actual)) == expected


def test_filter_by_ledger_matches_filter_by_policy_without_recomputing_metrics(spark):
    docs = table(
        spark, [*make_edge_case_rows(), *[(8, text) for text in LOW_QUALITY_CASES]]
    )
    ledger_df = quality.build_ledger(docs)
    for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY):
        filtered_df = quality.filter_by_ledger(docs, ledger_df, policy)
        assert Counter(collect_and_check_passthrough(filtered_df)) == Counter(
            collect_and_check_passthrough(quality.filter_by_policy(docs, policy))
        )
        assert "Python" not in get_executed_plan(filtered_df)


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é \U0001f600 <a>|": (2, 7, 3, 0, 0),
        "a\nb\na\na \n\n\na": (5, 5, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b\nc d e y a b c d E": (17, 17, 0, 0, 10),
        "a b c": (3, 3, 0, 0, 0),
        "d e a b c d e": (7, 7, 0, 0, 0),
    }
    actual = to_tuples(
        quality.build_ledger(table(spark, enumerate(cases)).coalesce(1)),
        *quality.METRIC_NAMES[:5],
    )
    assert actual == list(cases.values())


def test_each_rule_sets_its_own_bit(ledger):
    expected = [
        sum(quality.RULE_BITS[rule] for rule in rules)
        for rules in LOW_QUALITY_CASES.values()
    ]
    assert sorted(to_tuples(ledger, "doc_id", "failed_rules")) == list(
        enumerate(expected)
    )


def test_policies_read_only_the_ledger(ledger):
    for policy in (quality.BASE_POLICY, quality.LAYOUT_POLICY, quality.CURRENT_POLICY):
        verdicts_df = quality.apply_policy(ledger, policy).orderBy("doc_id")
        expected = [
            (rules.isdisjoint(policy.rules), policy.version)
            for rules in LOW_QUALITY_CASES.values()
        ]
        assert to_tuples(
            verdicts_df, "kept", "policy_version"
        ) == expected and "Python" not in get_executed_plan(verdicts_df)
    changes_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert sorted(to_tuples(changes_df, "kept_before", "kept_after", "documents")) == [
        (False, False, 2),
        (True, False, 7),
        (True, True, 1),
    ]


def test_ablations_count_documents_rejected_by_a_single_rule(ledger):
    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(ledger).collect()
    }
    symbol_heavy = ablations["symbol_heavy"]
    few_real_words_bit = quality.RULE_BITS["few_real_words"]
    assert (
        symbol_heavy.failing,
        symbol_heavy.regained,
        symbol_heavy.regained_words,
    ) == (2, 1, 60)
    assert (symbol_heavy.overlaps, symbol_heavy.implies) == (few_real_words_bit, 0)
    assert (
        ablations.keys() == quality.RULES.keys()
        and quality.compute_rule_ablations(ledger.limit(0)).isEmpty()
    )
    layout_regained = {
        row.rule: row.regained
        for row in quality.compute_rule_ablations(
            ledger, quality.LAYOUT_POLICY
        ).collect()
    }
    assert layout_regained["symbol_heavy"] == 2


def test_apply_policy_raises_on_ledger_with_unevaluated_rules(ledger):
    stale_ledger = ledger.withColumn(
        "evaluated_rules", col("evaluated_rules").bitwiseAND(quality.BASE_POLICY.mask)
    )
    assert (
        quality.apply_policy(stale_ledger, quality.BASE_POLICY).filter("kept").count()
        == 8
    )
    with pytest.raises(Exception, match="build it again"):
        quality.apply_policy(stale_ledger).collect()


def test_build_ledger_does_not_overwrite_existing_path(spark, tmp_path):
    docs = table(spark, [(1, generate_text(1))])
    path = str(tmp_path / "ledger")
    assert quality.build_ledger(docs, path).count() == 1
    with pytest.raises(AnalysisException):
        quality.build_ledger(docs, path)


def test_filter_by_policy_evaluates_udf_once_without_shuffle(spark):
    rows = make_edge_case_rows()
    filtered_df = quality.filter_by_policy(table(spark, rows))
    assert Counter(collect_and_check_passthrough(filtered_df)) == Counter(
        row for row in rows if len((row[1] or "").split()) >= 10
    )
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_verdicts_agree_with_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labelled_df = queries.quality_verdicts(spark, large_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        to_tuples(
            labelled_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05
