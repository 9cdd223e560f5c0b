"""Tests for the attribution and change reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tallyfolio.operators import attribution
from tallyfolio.operators.activity import compute_feed_latency
from tallyfolio.operators.quotes import build_attribute_history
from tests.builders import (
    make_book,
    make_delivery,
    make_df,
    march_date,
    quote,
    trade,
    values,
)


def test_profit_bridge_deducts_profit_of_closed_positions(spark):
    ledger = [
        trade(1, "A", 10, 98),
        trade(1, "B", 1, 50),
        trade(1, "A", -10, 130, dt="2021-04-20 12:00"),
    ]
    prices = [
        quote(1, "A", 100),
        quote(31, "A", 110),
        quote(1, "A", 120, dt="2021-04-10"),
    ]
    book = make_book(spark, ledger, prices, as_of=date(2021, 5, 15))
    bridge_df = attribution.compute_profit_bridge(
        book.month_end_valuation, book.moves, book.as_of
    )
    assert values(
        bridge_df,
        "month",
        "opening_profit",
        "price_gain",
        "trading",
        "closed",
        "closing_profit",
    ) == [
        (march_date(1), 0, 100, 20, 0, 120),
        (date(2021, 4, 1), 120, 100, 0, -220, 0),
    ]


def test_gains_split_into_market_allocation_and_selection(spark):
    ledger = [
        trade(1, "A", 1, 100),
        trade(1, "B", 1, 100, account="b"),
        trade(1, "C", 2, 100, account="c"),
    ]
    prices = [
        quote(1, "A", 100),
        quote(2, "A", 130),
        quote(1, "B", 100),
        quote(2, "B", 110),
        quote(1, "C", 100, None),
    ]
    gains_df = attribution.gain_sources(make_book(spark, ledger, prices).moves)
    assert values(gains_df, "account", "gain", "market", "allocation", "selection") == [
        pytest.approx(("a", 30, 10, 10, 10)),
        pytest.approx(("b", 10, 10, 10, -10)),
        pytest.approx(("c", 0, 20, -20, 0)),
    ]


def test_trade_timing_is_cash_weighted_and_requires_full_horizon(spark):
    buys = [
        trade(1, "A", 3, 100),
        trade(2, "A", 1, 100),
        trade(7, "A", 1, 100),
        trade(1, None, 1, 100),
    ]
    prices = [
        quote(day, "A", price)
        for day, price in {1: 100, 2: 80, 3: 120, 4: 0, 7: 90, 8: 99}.items()
    ]
    book = make_book(spark, [*buys, trade(3, "A", -1, 120)], prices)
    timing_df = attribution.compute_trade_timing(
        book.trades, book.quotes, book.as_of, horizon_days=2
    )
    assert values(
        timing_df, "operation_type", "trades", "measured", "later_return"
    ) == [
        ("buy", 4, 2, pytest.approx((300 * 0.2 + 100 * 0.5) / 400)),
        ("sell", 1, 0, None),
    ]


def test_attribute_history_ignores_nulls_and_adds_version_on_change(spark):
    types = ["Gold", None, "Gold", "gold ", "Mixed", "Gold"]
    daily_quotes = make_book(
        spark, [], [quote(day, "A", 1, kind) for day, kind in enumerate(types, start=1)]
    ).quotes
    assert values(
        build_attribute_history(daily_quotes),
        "valid_from",
        "valid_to",
        "value",
        "respelled",
    ) == [
        (march_date(1), march_date(3), "Gold", False),
        (march_date(4), march_date(4), "gold ", True),
        (march_date(5), march_date(5), "Mixed", False),
        (march_date(6), None, "Gold", False),
    ]


def test_feed_latency_is_measured_to_last_change_of_operation(spark):
    feed = [
        make_delivery("prompt", "2024-06-03 07:00"),
        make_delivery("prompt", "2024-06-03 07:00"),
        make_delivery("at night", "2024-06-02 22:00", date="2024-06-03T01:00:00+03:00"),
        make_delivery("late", "2024-06-08 07:00"),
        make_delivery("corrected", "2024-06-03 07:00"),
        make_delivery("corrected", "2024-06-08 07:00", payment=-999),
        make_delivery("undated", "2024-06-08 07:00", date=None),
    ]
    latency_df = compute_feed_latency(make_df(spark, "raw_operations", feed))
    assert values(
        latency_df, "delay_days", "operations", "redelivered", "percent_final"
    ) == [(0, 2, 0, 50), (5, 2, 1, 100)]
