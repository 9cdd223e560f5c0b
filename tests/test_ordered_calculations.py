"""Test block-wise ordered calculations against sequential loops, using groups that span many blocks."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, input_file_name, lit, when

from tallyfolio.operators import lots
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.queries.catalog import discover_queries
from tests.builders import make_book, trade, values
from tests.compare import assert_same_rows, expected


@pytest.fixture
def series():
    rng = Random(3)
    sizes = {"a": 1, "hot": 400, "y": 30, "z": 2}
    return {
        key: [rng.choice([None, None, rng.randint(-9, 9)]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def scan(spark, series, many_blocks):
    rows = [
        (key, step, value)
        for key, group in series.items()
        for step, value in enumerate(group)
    ]
    return OrderedScan.of(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
    )


def collect_scan_results(result: OrderedScan) -> list:
    return [row[2] for row in values(result.rows, "key", "step", "result")]


def reference_scan(series: dict, combine, initial) -> list:
    return [
        value
        for group in series.values()
        for value in list(accumulate([initial, *group], combine))[1:]
    ]


def test_skewed_key_is_partitioned_evenly(scan):
    rows_per_file = values(scan.rows.groupBy(input_file_name()).count(), "count")
    assert len(rows_per_file) >= 10 and max(rows_per_file) < 60


def test_running_totals(scan, series):
    assert collect_scan_results(
        scan.running_totals(result=col("value"))
    ) == reference_scan(series, lambda acc, value: acc + (value or 0), 0)


def test_running_latest(scan, series):
    sparse_value = when(F.abs("value") == 9, col("value"))
    assert collect_scan_results(
        scan.running_latest(result=sparse_value)
    ) == reference_scan(
        series, lambda acc, value: value if value in (9, -9) else acc, None
    )


def test_recurrence_across_blocks_and_arrow_batches(scan, series, settings):
    scale = when(col("value") == 0, 0.0).otherwise(0.97)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_scan_results(
            scan.recurrence("result", scale, coalesce("value", lit(0.0)))
        )
    assert actual == pytest.approx(
        reference_scan(
            series, lambda acc, value: 0 if value == 0 else 0.97 * acc + (value or 0), 0
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "chronological_order",
        "missing_split_suspects",
        "monthly_return_ranks",
        "moving_average_cost",
        "open_lots_fifo",
        "realized_profit_fifo",
    ],
)
def test_queries_match_expected_results_across_many_blocks(
    spark, odd_dir, many_blocks, name
):
    assert_same_rows(discover_queries()[name](spark, odd_dir), expected(odd_dir, name))


@pytest.fixture
def oversold(spark):
    """Return trades that buy two lots, sell into a short position, then partially cover it."""
    fills = [(10, 100), (10, 200), (-15, 300), (-10, 400), (3, 500)]
    return make_book(
        spark,
        [
            trade(day, "A", units, price)
            for day, (units, price) in enumerate(fills, start=1)
        ],
    ).trades


def test_fifo_matches_sales_to_oldest_lots_and_covering_buys(oversold):
    sales = values(
        lots.realized_profit_fifo(oversold),
        "date",
        "matched",
        "unmatched",
        "proceeds",
        "cost",
    )
    assert [sale[1:] for sale in sales] == [(15, 0, 4500, 2000), (8, 2, 3200, 2500)]


def test_average_cost_is_unchanged_by_partial_sales_and_resets_after_short(spark):
    fills = [(10, 100), (10, 200), (-15, 300), (-10, 400), (8, 500)]
    trades = make_book(
        spark,
        [
            trade(day, "A", units, price)
            for day, (units, price) in enumerate(fills, start=1)
        ],
    ).trades
    costs = values(lots.moving_average_cost(trades), "dt", "cost_basis", "avg_cost")
    assert [cost[1:] for cost in costs] == [
        (1000, 100),
        (3000, 150),
        (750, 150),
        (0, None),
        (1500, 500),
    ]


def test_average_cost_is_numerically_stable_after_many_near_total_sales(spark):
    trades = [trade(1, "A", 1, 7)] + [
        trade(2, "A", units, 7) for _ in range(1500) for units in (999, -999)
    ]
    assert values(
        lots.moving_average_cost(make_book(spark, trades).trades), "avg_cost"
    ) == pytest.approx([7] * len(trades))
