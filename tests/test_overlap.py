"""Test co-held securities, portfolio similarity and instrument grouping against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfolio.operators import overlap
from tallyfolio.operators.instruments import group_linked_instruments
from tallyfolio.operators.joins import pairs_in_tiles
from tests.builders import make_book, make_df, values
from tests.compare import get_executed_plan


@pytest.fixture(scope="module")
def portfolios():
    """Generate random variations of a few model portfolios, plus two accounts holding most or all securities."""
    rng = Random(5)
    all_isins = [f"I{i:02d}" for i in range(60)]
    strategies = [rng.sample(all_isins[:25], size) for size in (3, 4, 7, 10, 10, 17)]
    isins_by_account = {"omnibus": set(all_isins), "index": set(all_isins[:40])}
    for i in range(120):
        strategy_isins = [isin for isin in rng.choice(strategies) if rng.random() < 0.9]
        isins_by_account[f"a{i}"] = {
            *strategy_isins,
            *rng.sample(all_isins, rng.choice([0, 0, 1, 3])),
        }
    return isins_by_account


@pytest.fixture(scope="module")
def holdings(spark, portfolios):
    return spark.createDataFrame(
        [(account, isin) for account, isins in portfolios.items() for isin in isins],
        "account string, isin string",
    )


@pytest.fixture(scope="module")
def similar(portfolios):
    eligible = sorted(
        (account, isins) for account, isins in portfolios.items() if len(isins) >= 4
    )
    pairs = [
        (a, b, len(x & y), len(x | y)) for (a, x), (b, y) in combinations(eligible, 2)
    ]
    return [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in pairs
        if 10 * n_shared >= 7 * n_union
    ]


@pytest.fixture
def proposed(monkeypatch):
    """Capture the candidate security pairs generated for narrow (few holdings) and wide (many holdings) accounts."""
    candidate_dfs = []

    def make_spy(func):
        return lambda *args: candidate_dfs.append(func(*args)) or candidate_dfs[-1]

    for name in ("pairs_in_tiles", "_held_by_wide_accounts"):
        monkeypatch.setattr(overlap, name, make_spy(getattr(overlap, name)))
    return candidate_dfs


def test_tiled_self_join_emits_each_pair_once(spark):
    rows = [("large", member) for member in range(30)] + [
        ("small", 1),
        ("small", 2),
        ("single", 1),
    ]
    pairs = pairs_in_tiles(
        spark.createDataFrame(rows, "team string, member int"),
        "team",
        "member",
        tile_size=4,
    )
    assert values(pairs, *pairs.columns) == [
        *[("large", a, b) for a, b in combinations(range(30), 2)],
        ("small", 1, 2),
    ]


def test_co_holding_counts_include_largest_portfolios(spark, portfolios, holdings):
    counts = Counter(
        pair for isins in portfolios.values() for pair in combinations(sorted(isins), 2)
    )
    actual = values(
        overlap.find_co_held_securities(holdings, make_book(spark, []).quotes),
        "isin_1",
        "isin_2",
        "accounts",
        "days",
    )
    assert actual == sorted(
        (*pair, accounts, 0) for pair, accounts in counts.items() if accounts >= 3
    )


def test_ten_omnibus_accounts_generate_only_qualifying_candidate_pairs(spark, proposed):
    isins_by_account = {
        f"omnibus{i}": sorted(Random(i).sample(range(300), 120)) for i in range(10)
    }
    holdings = spark.createDataFrame(
        [
            (name, f"{n:03d}")
            for name in isins_by_account
            for n in isins_by_account[name]
        ],
        ["account", "isin"],
    )
    actual = values(
        overlap.find_co_held_securities(holdings, make_book(spark, []).quotes),
        "isin_1",
        "isin_2",
        "accounts",
    )
    counts = Counter(
        pair for isins in isins_by_account.values() for pair in combinations(isins, 2)
    )
    assert actual == sorted(
        (f"{a:03d}", f"{b:03d}", accounts)
        for (a, b), accounts in counts.items()
        if accounts >= 3
    )
    assert sum(pairs.count() for pairs in proposed) == len(actual)


def test_all_similar_portfolios_are_found(holdings, similar):
    result_df = overlap.find_similar_portfolios(holdings)
    assert any(jaccard == 0.7 for *_, jaccard in similar)
    assert values(result_df, *result_df.columns) == similar


def test_all_pairs_are_found_when_every_security_has_over_1000_holders(spark):
    is_held = np.random.default_rng(1).random((2300, 24)) < 0.5
    n_shared = is_held.astype(int) @ is_held.T
    n_union = is_held.sum(axis=1)[:, None] + is_held.sum(axis=1) - n_shared
    is_eligible = is_held.sum(axis=1) >= 4
    expected_pairs = np.argwhere(
        np.triu(10 * n_shared >= 7 * n_union, 1) & is_eligible & is_eligible[:, None]
    ).tolist()
    rows = [(f"{account:04d}", f"I{isin}") for account, isin in np.argwhere(is_held)]
    result_df = overlap.find_similar_portfolios(
        spark.createDataFrame(rows, "account string, isin string")
    )
    assert is_held.sum(axis=0).min() > 1000 and expected_pairs
    assert values(result_df, *result_df.columns[:3]) == [
        (f"{a:04d}", f"{b:04d}", n_shared[a, b]) for a, b in expected_pairs
    ]


def test_pairs_from_large_groups_of_identical_portfolios_are_not_skewed(
    spark, settings
):
    holdings = spark.range(3000).selectExpr(
        "string(id) AS account", "explode(sequence(0, 8 + id % 2)) AS number"
    )
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 16}
    ):
        result_df = overlap.find_similar_portfolios(
            holdings.withColumn("isin", col("number").cast("string"))
        )
        partition_sizes = values(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert (
            "Exchange"
            not in get_executed_plan(result_df).partition("explode(accounts_1")[0]
        )
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < 2 * sum(partition_sizes) / 16
    )


def test_three_omnibus_accounts_generate_candidates_only_from_common_holdings(
    spark, proposed
):
    isins_by_account = {
        "one": range(200),
        "two": range(100, 300),
        "three": [*range(104), *range(200, 300)],
    }
    isins_by_account |= {f"small {i}": [i] for i in range(300)} | {"pair": [0, 1]}
    rows = [
        (account, f"{isin:03d}")
        for account, isins in isins_by_account.items()
        for isin in isins
    ]
    holdings = spark.createDataFrame(rows, "account string, isin string")
    result_df = overlap.find_co_held_securities(holdings, make_book(spark, []).quotes)
    common_pairs = [
        (*pair, 3) for pair in combinations(["100", "101", "102", "103"], 2)
    ]
    assert values(result_df, "isin_1", "isin_2", "accounts") == [
        ("000", "001", 3),
        *common_pairs,
    ]
    assert sum(pairs.count() for pairs in proposed) == 7


def test_instrument_grouping_handles_long_chains_and_skewed_identifiers(spark):
    figis = Random(2).sample(range(1000, 2000), 300)
    chain = [
        dict(figi=f"C{figi}", isin=f"I{i // 2}", ticker=f"T{(i + 1) // 2}")
        for i, figi in enumerate(figis)
    ]
    star = [dict(figi=f"S{i:03d}", isin="hot", ticker=None) for i in range(200)]
    singletons = [
        dict(figi="L1", isin=None, ticker=None),
        dict(figi="L2", isin=None, ticker="hot"),
    ]
    groups = group_linked_instruments(
        make_df(spark, "instruments", chain + star + singletons)
    )
    assert Counter(values(groups, "group_figi", "figis", "isins", "tickers")) == {
        (f"C{min(figis)}", 300, 150, 151): 300,
        ("S000", 200, 1, 0): 200,
        ("L1", 1, 0, 0): 1,
        ("L2", 1, 0, 1): 1,
    }
