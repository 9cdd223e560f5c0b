"""Tests for reading the latest valid response from a log. All failed and malformed responses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfolio.operators import joins
from tallyfolio.sources import answers, broker
from tallyfolio.sources.charts import get_latest_price_series
from tests.builders import answer, make_df, values
from tests.compare import get_executed_plan

# Ends like a complete response, so the truncation can only be detected by parsing.
TRUNCATED_RESPONSE = '{"payload": {"operations": [{"trades": []}'
FAILED_RESPONSES = [
    None,
    "",
    "Try later",
    '{"status": "Error"}',
    '{"payload": {"operations": [{"id',
    "[]",
    TRUNCATED_RESPONSE,
]


def history(*ids) -> dict:
    return {
        "payload": {
            "operations": [
                {"id": op_id, "date": "2024-06-03T10:00:00"} for op_id in ids
            ]
        }
    }


def make_response_log(account: str, bodies: list) -> list[dict]:
    """Build an account's response log with one response per day, oldest first."""
    return [
        answer(body, datetime(2024, 7, 1) + timedelta(day), account=account)
        for day, body in enumerate(bodies)
    ]


def operations(spark, log: list[dict]):
    return broker.parse_history_operations(
        broker.get_latest_histories(make_df(spark, "operation_payloads", log))
    )


@pytest.fixture
def rounds(monkeypatch):
    """Record the fetch IDs of the responses parsed in each round."""
    fetch_ids_by_round = []

    def spy_deal_entries(responses_df, **kwargs):
        fetch_ids_by_round.append(values(responses_df, "fetch_id"))
        return answers.deal_entries(responses_df, **kwargs)

    monkeypatch.setattr(broker, "deal_entries", spy_deal_entries)
    return fetch_ids_by_round


def test_superseded_responses_are_not_parsed(spark, rounds):
    valid_log = make_response_log("steady", [history(str(day)) for day in range(30)])
    failed_log = make_response_log(
        "refused", [history("old"), history("kept"), *FAILED_RESPONSES[:5]]
    )
    truncated_log = make_response_log(
        "cut", [history("old"), history("kept"), TRUNCATED_RESPONSE]
    )
    result_df = operations(spark, [*valid_log, *failed_log, *truncated_log])
    assert values(result_df, "account", "id") == [
        ("cut", "kept"),
        ("refused", "kept"),
        ("steady", "29"),
    ]
    assert rounds == [
        [
            valid_log[-1]["fetch_id"],
            failed_log[1]["fetch_id"],
            truncated_log[2]["fetch_id"],
        ],
        [truncated_log[1]["fetch_id"]],
    ]


def test_many_consecutive_failures_need_few_parse_rounds(spark, rounds):
    log = make_response_log(
        "a", [history("old"), history("kept"), *[TRUNCATED_RESPONSE] * 12]
    )
    assert values(
        operations(
            spark, [*log, *make_response_log("never", [TRUNCATED_RESPONSE] * 3)]
        ),
        "id",
    ) == ["kept"]
    assert len(rounds) == 5


def test_selects_latest_valid_responses_despite_bloom_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITMAPS", 1)
    monkeypatch.setattr(joins, "_BITMAP_BITS", 64)
    rng, log, latest_by_account = Random(3), [], {}
    for i in range(400):
        body = rng.choice(
            [history(), history(f"{i}a", f"{i}b"), *rng.sample(FAILED_RESPONSES, 2)]
        )
        log.append(
            answer(
                body, f"2024-07-0{rng.randint(1, 3)}", account=str(rng.randrange(80))
            )
        )
    for row in sorted(log, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        if row["body"] not in FAILED_RESPONSES:
            latest_by_account[row["account"]] = json.loads(row["body"])["payload"][
                "operations"
            ]
    histories = broker.get_latest_histories(make_df(spark, "operation_payloads", log))
    assert values(broker.get_fetched_accounts(histories), "account") == sorted(
        latest_by_account
    )
    assert values(
        broker.parse_history_operations(histories), "account", "position", "id"
    ) == sorted(
        (account, position, entry["id"])
        for account, entries in latest_by_account.items()
        for position, entry in enumerate(entries, 1)
    )


def test_skewed_account_entries_are_parsed_across_partitions(spark, many_blocks):
    parsed_df = operations(spark, make_response_log("hot", [history(*range(20_000))]))
    partition_counts = values(parsed_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_counts) == 20_000
        and max(partition_counts) <= 10_000
        and len(parsed_df.inputFiles()) > 4
    )


def test_entries_are_shuffled_as_text_without_source_array(spark):
    log_df = make_df(
        spark, "operation_payloads", make_response_log("a", [history("1")])
    ).repartition(1)
    plan = get_executed_plan(
        answers.deal_entries(log_df, ["payload", "operations"], "struct<id: string>")
    )
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    shuffle_input, upstream_node = pre_shuffle.splitlines()[1:3]
    assert (
        "from_json" in post_shuffle
        and "entries#" not in post_shuffle + shuffle_input.partition("),")[2]
        and "body#" not in shuffle_input
    )
    assert "Generate" in shuffle_input + upstream_node


def test_bloom_filter_excludes_unmatched_rows_without_shuffling_them(spark, settings):
    large_df = spark.range(100_000).withColumn("body", col("id").cast("string"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        candidates_df, unmatched_df = joins.split_by_bloom_filter(
            large_df, spark.range(0, 100_000, 10), "id"
        )
        assert (
            "SortMergeJoin" not in get_executed_plan(candidates_df)
            and get_executed_plan(candidates_df).count("Exchange hash") == 1
        )
        candidate_ids = values(candidates_df, "id")
    assert (
        set(candidate_ids) >= set(range(0, 100_000, 10)) and len(candidate_ids) < 10_100
    )
    assert sorted(candidate_ids + values(unmatched_df, "id")) == list(range(100_000))


def test_malformed_chart_falls_back_to_latest_valid_response(spark):
    bodies = [
        [{"data": [[1, 1]]}],
        [{"data": [[2, 2]]}],
        '[{"data": [[3, 3]]}',
        '[{"data": [[4, 4]',
    ]
    log = [
        answer(body, f"2024-07-0{day}", isin="I") for day, body in enumerate(bodies, 1)
    ]
    assert get_latest_price_series(make_df(spark, "charts", log)).collect() == [
        ("I", [["2", "2"]])
    ]


def test_valid_json_is_never_classified_as_not_json(spark):
    expected_reasons = {
        '{"x":1}': "unexpected_content",
        '{"x":1,"x":2}': "unexpected_content",
        "{": "not_json",
        " ": "empty",
    }
    log = [
        answer(body, account=body)
        for body in [*expected_reasons, '{"x":1,"x":2,"payload":{"operations":[]}}']
    ]
    failed_df = answers.get_failed_responses(
        make_df(spark, "operation_payloads", log),
        "account",
        broker.has_payload_list("operations"),
    )
    assert dict(values(failed_df, "request_key", "reason")) == expected_reasons
