"""Test that report run steps receive only the rows they need from stored tables."""

from __future__ import annotations

from datetime import date

from tallyfolio.operators import reports
from tallyfolio.plans import report_run
from tallyfolio.settings import AS_OF
from tests.builders import make_delivery, values, write_tables


def test_run_limits_pricing_to_traded_securities_and_allocation_to_latest_date(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        raw_operations=[make_delivery("1", "2024-06-03")],
        instruments=[dict(figi="F", ticker="T", isin="traded")],
        quotes=[
            dict(isin=isin, dt="2024-06-03", close_price=110, asset_type="x")
            for isin in ("traded", "other")
        ],
        stock_splits=[],
    )
    pricing_inputs = []
    allocation_inputs = []
    price_fn = report_run.price_spans
    allocate_fn = reports.allocation_by_type
    monkeypatch.setattr(
        report_run,
        "price_spans",
        lambda spans, quotes: pricing_inputs.append(quotes) or price_fn(spans, quotes),
    )
    monkeypatch.setattr(
        reports,
        "allocation_by_type",
        lambda df: allocation_inputs.append(df) or allocate_fn(df),
    )
    run = report_run.run_feed_reports(
        spark, report_run.RunSettings(data_dir, str(tmp_path / "out"), AS_OF)
    )
    assert values(pricing_inputs[0], "isin") == ["traded"] and values(
        run["daily_quotes"], "isin"
    ) == ["other", "traded"]
    assert (
        values(allocation_inputs[0], "date") == [date(2024, 6, 30)]
        and run["valuation"].count() == 28
    )
    assert values(run["allocation_by_type"], "asset_type", "invested", "percent") == [
        ("x", 1000, 100)
    ]
