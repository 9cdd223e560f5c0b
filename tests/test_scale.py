"""Tests for the physical plans produced for large and skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, rand, spark_partition_id, when

from tallyfolio.operators.joins import lookup_join
from tallyfolio.plans.book import Book
from tallyfolio.plans.restatements import find_accounts_to_restate
from tallyfolio.queries.catalog import discover_queries
from tallyfolio.settings import AS_OF
from tests.builders import (
    make_book,
    make_delivery,
    make_df,
    march_date,
    quote,
    trade,
    values,
)
from tests.compare import assert_same_rows, get_executed_plan, expected

# Simulate large inputs: disable automatic broadcasts and treat partitions of a few kilobytes as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_lookup_join_splits_skewed_key_next_to_aggregate(spark, settings):
    facts_df = spark.range(20_000, numPartitions=4).withColumn(
        "key", when(rand(1) < 0.5, 0).otherwise(col("id"))
    )
    totals_df = facts_df.groupBy("key").count()
    keys_df = facts_df.select(col("id").alias("key"))
    with settings(
        LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        assert "skew=true" not in get_final_plan(
            facts_df.join(totals_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(lookup_join(facts_df, totals_df, ["key"]))
        assert "skew=true" not in get_final_plan(
            facts_df.join(keys_df, "key", "left_semi").groupBy("key").count()
        )
        assert "skew=true" in get_final_plan(
            lookup_join(facts_df, keys_df, ["key"], "left_semi").groupBy("key").count()
        )


def test_valuation_handles_skew_in_every_join_and_never_shuffles_daily_rows(
    spark, odd_dir, settings
):
    with settings(LARGE_SCALE_SETTINGS):
        plan = get_final_plan(Book.load(spark, odd_dir, AS_OF).valuation)
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") > 0
    after_date_expansion = plan[: plan.index("Generate explode")]
    assert not re.search("Exchange|Sort|Window", after_date_expansion)


def test_daily_rows_are_balanced_across_tasks_despite_account_and_security_skew(
    spark, many_blocks
):
    securities = [f"I{number}" for number in range(500)]
    ledger = [trade(1, isin, 1, 100, account="omnibus") for isin in securities]
    ledger += [
        trade(1, isin, 1, 100, account=f"holder of {security}")
        for security in securities
        for isin in (security, "popular")
    ]
    valuation_df = make_book(
        spark, ledger, [quote(1, "popular", 100)], as_of=march_date(31)
    ).valuation
    rows_per_task = values(valuation_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 1500 * 30
    assert max(rows_per_task) < sum(rows_per_task) / 8


@pytest.mark.parametrize(
    "name, generates_days",
    [
        ("portfolio_return_curve", True),
        ("holdings_summary", False),
        ("allocation_by_type", False),
        ("purchase_markers", False),
    ],
)
def test_only_daily_reports_expand_dates(spark, odd_dir, name, generates_days):
    plan = get_executed_plan(discover_queries()[name](spark, odd_dir))
    assert ("sequence(first_day" in plan) == generates_days


def test_valuation_prunes_columns_and_pushes_down_filters(spark, odd_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_executed_plan(
            Book.load(spark, odd_dir, AS_OF, accounts=["007"]).valuation
        )
    (feed_scan,) = [line for line in plan.splitlines() if "raw_operations" in line]
    assert "EqualTo(account,007)" in feed_scan and "trades:" not in feed_scan
    assert all(
        "LessThan(dt," in line for line in plan.splitlines() if "quotes.parquet" in line
    )
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "holdings_summary",
        "purchase_markers",
        "daily_account_returns",
        "security_exposure_daily",
    ],
)
def test_results_match_with_auto_broadcast_disabled(spark, odd_dir, settings, name):
    with settings(LARGE_SCALE_SETTINGS):
        assert_same_rows(
            discover_queries()[name](spark, odd_dir), expected(odd_dir, name)
        )


def get_plan_after_date_expansion(spark, data_dir: str, name: str) -> str:
    """Return the part of a query's plan that runs after date ranges are expanded into daily rows."""
    plan = get_final_plan(discover_queries()[name](spark, data_dir))
    return plan[: plan.index("sequence(first_day")]


def test_quotes_are_joined_before_date_expansion(spark, odd_dir, settings):
    with settings(LARGE_SCALE_SETTINGS):
        assert not re.search(
            "Exchange|Sort",
            get_plan_after_date_expansion(spark, odd_dir, "attach_quotes"),
        )


def test_active_tickers_are_selected_before_date_expansion(spark, odd_dir, settings):
    with settings(LARGE_SCALE_SETTINGS):
        assert not re.search(
            "Exchange|Sort",
            get_plan_after_date_expansion(spark, odd_dir, "active_ticker_history"),
        )


def test_valuation_is_written_without_sorting_daily_rows(spark, odd_dir, tmp_path):
    discover_queries()["position_valuation"](spark, odd_dir, output=str(tmp_path))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    after_date_expansion = plan[: plan.index("Generate")]
    assert "WriteFiles" in after_date_expansion and not re.search(
        "Exchange|Sort", after_date_expansion
    )


@pytest.mark.parametrize("name", ["daily_return_by_type", "portfolio_return_curve"])
def test_daily_totals_are_never_shuffled(spark, odd_dir, name):
    assert "Exchange" not in get_plan_after_date_expansion(spark, odd_dir, name)


def test_only_deliveries_affecting_reported_dates_trigger_restatement(spark):
    july = "2024-07-02T10:00:00+03:00"
    feed = [
        *[
            make_delivery("1", "2024-06-04", account=name)
            for name in ("quiet", "trades on", "cancelled", "moved")
        ],
        make_delivery("2", "2024-07-02", account="trades on", date=july),
        make_delivery("1", "2024-07-02", account="cancelled", status="Decline"),
        make_delivery("1", "2024-07-02", account="moved", date=july),
        make_delivery("1", "2024-07-01", account="late"),
    ]
    restated_df = find_accounts_to_restate(
        make_df(spark, "raw_operations", feed), AS_OF
    )
    assert values(restated_df, "account") == ["cancelled", "late", "moved"]


def test_daily_gains_are_not_shuffled_for_totals_or_benchmarks(spark, odd_dir):
    assert "Exchange" not in get_plan_after_date_expansion(
        spark, odd_dir, "daily_account_returns"
    )
    assert (
        get_final_plan(discover_queries()["gain_sources"](spark, odd_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_refreshed_price_files_are_not_rescanned_downstream(spark, odd_dir):
    assert "FileScan csv" not in get_executed_plan(
        discover_queries()["quote_history_refresh"](spark, odd_dir)
    )


def test_chart_markers_do_not_rescan_feed(spark, odd_dir):
    assert not [
        path
        for path in discover_queries()["return_charts"](spark, odd_dir).inputFiles()
        if "raw_oper" in path
    ]


def test_return_pivot_does_not_shuffle_daily_returns(spark, odd_dir):
    assert "Exchange" not in get_plan_after_date_expansion(
        spark, odd_dir, "return_pivot"
    )


def test_correlation_matrix_does_not_shuffle_daily_returns(spark, odd_dir, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "tallyfolio.operators.reports.materialize",
        lambda df, label: captured_dfs.append(df) or df,
    )
    discover_queries()["correlation_matrix"](spark, odd_dir)
    plan = get_executed_plan(captured_dfs[0])
    assert (
        "Exchange"
        not in plan[plan.index("Generate inline") : plan.index("sequence(first_day")]
    )


def test_asset_types_are_paired_without_shuffling_daily_returns(spark, odd_dir):
    plan = get_plan_after_date_expansion(spark, odd_dir, "correlation_pairs")
    assert "Exchange" not in plan[plan.index("Generate inline") :]


def test_risk_parity_shuffles_daily_returns_once(spark, odd_dir):
    assert (
        get_plan_after_date_expansion(spark, odd_dir, "risk_parity_allocation").count(
            "Exchange"
        )
        == 1
    )


def test_ranked_reports_share_materialized_net_trades(spark, odd_dir):
    report_df = discover_queries()["report_order"](spark, odd_dir)
    assert not [path for path in report_df.inputFiles() if "raw_oper" in path]
    assert "net_count" not in get_executed_plan(report_df)
