"""Tests for replacing stored price histories with collected chart data."""

from __future__ import annotations

from tallyfolio.plans.refresh import MarketResponses, QuoteRefresh
from tallyfolio.sources.tables import Tables
from tests.builders import answer, quote, values, write_tables
from tests.compare import get_executed_plan


def test_small_refresh_replaces_price_histories_without_shuffle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        quotes=[quote(2, isin, 100) for isin in ("charted", "kept")],
        searches=[
            answer({"total": 1, "currentResults": [{}]}, isin="charted", kind="etf")
        ],
        charts=[answer([{"data": [[1_614_556_800_000, 150]]}], isin="charted")],
        instrument_pages=[],
    )
    tables = Tables(spark, data_dir)
    refresh = QuoteRefresh(
        MarketResponses.decode(tables),
        tables["quotes"].select("isin"),
        str(tmp_path / "out"),
    )
    prices = refresh.applied_to(tables["quotes"])
    assert values(prices, "isin", "close_price") == [("charted", 150), ("kept", 100)]
    assert "Exchange hashpartitioning" not in get_executed_plan(prices)
