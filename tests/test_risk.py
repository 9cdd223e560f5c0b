"""Tests for the daily return changes used to compute risk parity."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tallyfolio.operators.risk import risk_parity_allocation
from tallyfolio.queries import exposure
from tallyfolio.settings import AS_OF
from tests.builders import values
from tests.compare import get_executed_plan


def test_returns_are_aggregated_by_month_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(exposure.risk_parity_allocation(spark, odd_dir))
    _, shuffle_input, *_ = plan[plan.index("Exchange") :].splitlines()
    assert "HashAggregate(keys=[account" in shuffle_input and "levels#" in shuffle_input


def test_daily_changes_span_month_boundaries_but_not_missing_dates(spark):
    calendar = pd.date_range("2023-12-20", "2024-06-30", name="date")
    levels = pd.DataFrame(
        np.random.default_rng(1).normal(size=(len(calendar), 3)),
        calendar,
        ["x", "y", "sold"],
    )
    levels.loc["2024-01-31", "x"] = levels.loc["2024-06-01", "y"] = levels.loc[
        "2024-06-30", "sold"
    ] = np.nan
    levels.loc["2024-04-01":"2024-04-30", "y"] = np.nan
    rows = [
        ("a", day.date(), name, float(level))
        for name in levels
        for day, level in levels[name].dropna().items()
    ]
    returns_df = spark.createDataFrame(
        rows, "account string, date date, asset_type string, profit double"
    )
    actual = values(
        risk_parity_allocation(returns_df, AS_OF), "asset_type", "days", "volatility"
    )
    changes = levels[["x", "y"]].diff().dropna()
    assert [row[:2] for row in actual] == [("x", len(changes)), ("y", len(changes))]
    assert np.allclose([row[2] for row in actual], changes.std())
