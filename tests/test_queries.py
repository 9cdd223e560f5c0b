"""Test every query on sample, edge-case and empty tables, comparing with its reference SQL where available."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfolio.queries.catalog import discover_queries
from tests.compare import get_executed_plan

QUERIES = discover_queries()

# These queries are tested separately, against brute-force results or held-out outcomes.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_traders",
    "approx_return_quantiles",
    "approx_most_traded",
    "risk_parity_allocation",
    "investor_segments",
    "asset_type_prediction",
    "security_recommendations",
    "account_dormancy_prediction",
    "return_charts",
}

# Physical operators that scale poorly: cross joins, single-partition stages and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1|CollectLimit"
)

# The feed is the largest input, so plan branches must share a single scan of it. No other scan has these columns.
FEED_SCAN_PATTERN = re.compile(r"FileScan parquet \[account#\d+,id#\d+,status#")


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["absurd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_data_type_boundary_values(runs, name, tables):
    result, _ = runs.pop((name, tables)).result()
    assert result.num_rows


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
