"""Test positions, valuation and reports on a small hand-calculated portfolio and on edge cases."""

from __future__ import annotations

from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, dayofmonth

from tallyfolio.operators import reports
from tallyfolio.operators.drawing import return_charts
from tallyfolio.storage.scratch import materialize
from tests.builders import make_book, quote, trade, values

EQUITIES = "Акции"
BONDS = "Облигации"
GOLD = "Золото"


def to_rounded_tuples(df, *columns):
    """Return sorted tuples, with dates as the day of the month and floats and decimals rounded to four places."""

    def normalize(value):
        return (
            round(float(value), 4)
            if isinstance(value, (float, Decimal))
            else getattr(value, "day", value)
        )

    return [tuple(map(normalize, row)) for row in values(df, *columns)]


@pytest.fixture(scope="module")
def example(spark):
    """Build the example portfolio as of the 9th. The 6th and 7th fall on a weekend."""
    trades = [
        trade(1, "A", 10, 100),
        trade(1, "C", 4, 50),
        trade(2, "B", 1, 1000),
        trade(2, None, 10, 74),
        trade(3, "A", 10, 110, operation_type="buy_card"),
        trade(3, "C", -4, 60),
        trade(4, "A", 0, 0, operation_type="dividend", total_price=30),
        trade(4, "D", 3, 100),
        trade(5, "A", -5, 120),
        trade(6, "C", 2, 70),
        trade(9, "A", 1, 130),
    ]
    prices = {
        ("A", EQUITIES): {1: 100, 2: 105, 3: 110, 4: 108, 5: 120, 8: 125, 9: 999},
        ("B", BONDS): {2: 100, 3: 101, 4: 99, 5: 102, 8: 103},
        ("C", GOLD): {1: 50, 2: 55, 3: 60, 5: 68, 8: 72},
        ("D", None): {3: 99, 5: 101},
    }
    quotes = [
        quote(day, isin, price, asset_type)
        for (isin, asset_type), history in prices.items()
        for day, price in history.items()
    ]
    return make_book(spark, trades, quotes, splits=[("B", 2, 10)])


@pytest.fixture(scope="module")
def valuation(example):
    return materialize(example.valuation, "example")


def test_valuation(valuation):
    expected_spans = [
        ("A", [1], 10, 1000, 100, 100, 0, 0),
        ("A", [2], 10, 1000, 100, 105, 50, 5),
        ("A", [3], 20, 2100, 105, 110, 100, 4.7619),
        ("A", [4], 20, 2100, 105, 108, 60, 2.8571),
        ("A", [5, 6, 7], 15, 1500, 100, 120, 300, 20),
        ("A", [8], 15, 1500, 100, 125, 375, 25),
        ("B", [2], 10, 1000, 100, 100, 0, 0),
        ("B", [3], 10, 1000, 100, 101, 10, 1),
        ("B", [4], 10, 1000, 100, 99, -10, -1),
        ("B", [5, 6, 7], 10, 1000, 100, 102, 20, 2),
        ("B", [8], 10, 1000, 100, 103, 30, 3),
        ("C", [1], 4, 200, 50, 50, 0, 0),
        ("C", [2], 4, 200, 50, 55, 20, 10),
        ("C", [6, 7], 2, 100, 50, 55, 10, 10),
        ("C", [8], 2, 100, 50, 72, 44, 44),
        ("D", [4], 3, 300, 100, None, None, None),
        ("D", [5, 6, 7, 8], 3, 300, 100, 101, 3, 1),
    ]
    columns = (
        "quantity",
        "buy_price",
        "avg_price",
        "close_price",
        "profit_money",
        "profit_percent",
    )
    assert to_rounded_tuples(valuation, "isin", "date", *columns) == [
        (isin, day, *metrics) for isin, days, *metrics in expected_spans for day in days
    ]


def test_allocation_total_includes_positions_with_null_asset_type(valuation):
    allocation = to_rounded_tuples(
        reports.allocation_by_type(valuation), "asset_type", "percent"
    )
    assert allocation == [(EQUITIES, 51.72), (GOLD, 3.45), (BONDS, 34.48)]


def test_return_summary(valuation):
    summary = reports.return_summary_by_type(reports.daily_return_by_type(valuation))
    assert to_rounded_tuples(summary, *summary.columns[1:]) == [
        (EQUITIES, 0, 25, 25, 7),
        (GOLD, 0, 44, 44, 7),
        (BONDS, -1, 3, 3, 6),
    ]


def test_correlation_pairs(valuation):
    pairs = reports.correlation_pairs(reports.daily_return_by_type(valuation))
    assert to_rounded_tuples(pairs, "position", "type_1", "type_2", "correlation") == [
        (1, BONDS, EQUITIES, 0.9266),
        (2, GOLD, EQUITIES, 0.702),
        (3, BONDS, GOLD, 0.6623),
    ]


def test_holdings_summary(valuation):
    summary = reports.holdings_summary(valuation)
    assert to_rounded_tuples(summary, "position", *summary.columns[1:-1]) == [
        (1, "A", 15, 1500, 100, 0, 25, 25, 7),
        (2, "B", 10, 1000, 100, -1, 3, 3, 6),
        (3, "D", 3, 300, 100, 1, 1, 1, 4),
        (4, "C", 2, 100, 50, 0, 44, 44, 7),
    ]


def test_curve_and_purchase_markers(example, valuation):
    curve = reports.portfolio_return_curve(valuation)
    assert to_rounded_tuples(curve, "date", "profit") == list(
        enumerate(
            [0, 3.1818, 3.5484, 1.4706, 11.5357, 11.4828, 11.4828, 15.5862], start=1
        )
    )
    markers = reports.purchase_markers(example.trades, valuation, curve)
    assert to_rounded_tuples(markers, "date", "purchases", "marker_size") == [
        (1, 1200, 100),
        (2, 1000, 45.4545),
        (3, 1100, 35.4839),
        (4, 300, 8.8235),
        (6, 140, 4.8276),
    ]


def test_chart_plots_curve_to_scale_with_one_marker_per_purchase_day(
    example, valuation
):
    curve = reports.portfolio_return_curve(valuation)
    (svg,) = values(
        return_charts(
            curve, reports.purchase_markers(example.trades, valuation, curve)
        ),
        "svg",
    )
    root = ElementTree.fromstring(svg)
    points = [
        tuple(map(float, point.split(",")))
        for point in root.find("{*}polyline").get("points").split()
    ]
    (left, baseline), (right, top) = points[0], points[-1]
    data_points = [
        (
            1 + 7 * (x - left) / (right - left),
            15.5862 * (y - baseline) / (top - baseline),
        )
        for x, y in points
    ]
    assert data_points == [
        pytest.approx(point, abs=0.01)
        for point in to_rounded_tuples(curve, "date", "profit")
    ]
    markers = root.findall("{*}circle")
    assert [
        (float(marker.get("cx")), float(marker.get("cy"))) for marker in markers
    ] == [points[i] for i in (0, 1, 2, 3, 5)]
    radii = [float(marker.get("r")) for marker in markers]
    assert radii == sorted(set(radii), reverse=True)


def test_single_day_chart_with_null_return_is_valid_svg(spark):
    zero_cost_book = make_book(spark, [trade(8, "A", 1, 0, account="<a&b>")])
    curve = reports.portfolio_return_curve(zero_cost_book.valuation)
    (svg,) = values(
        return_charts(
            curve,
            reports.purchase_markers(
                zero_cost_book.trades, zero_cost_book.spans, curve
            ),
        ),
        "svg",
    )
    assert (
        "<a&b>" in "".join(ElementTree.fromstring(svg).itertext()) and "NaN" not in svg
    )


def test_purchase_markers_are_drawn_when_net_investment_is_not_positive(spark):
    book = make_book(
        spark,
        [
            trade(1, "A", 2, 100),
            trade(2, "A", -1, 400),
            trade(3, "A", 1, 100),
            trade(4, "A", 1, 100),
        ],
    )
    curve = reports.portfolio_return_curve(book.valuation)
    (svg,) = values(
        return_charts(curve, reports.purchase_markers(book.trades, book.spans, curve)),
        "svg",
    )
    assert [
        marker.get("r") for marker in ElementTree.fromstring(svg).findall("{*}circle")
    ] == ["9.0", "4.0", "4.0"]


def test_split_adjustments_compound_and_preserve_total_price(spark):
    trades = [
        trade(1, "A", 1, 1000),
        trade(3, "A", 1, 10),
        trade(1, "B", 3, 10),
        trade(4, "B", 3, 20),
    ]
    adjusted = make_book(
        spark, trades, splits=[("A", 2, 100), ("A", 30, 10), ("B", 3, 0.5), ("B", 5, 0)]
    ).trades
    assert to_rounded_tuples(
        adjusted, "isin", "date", "count", "unit_price", "total_price"
    ) == [
        ("A", 1, 1000, 1, -1000),
        ("A", 3, 10, 1, -10),
        ("B", 1, 1.5, 20, -30),
        ("B", 4, 3, 20, -60),
    ]


def test_zero_and_negative_cost(spark):
    trades = [trade(7, "A", 10, 100, account=name) for name in ("zero", "negative")]
    trades += [
        trade(8, "A", -5, 200, account="zero"),
        trade(8, "A", -5, 300, account="negative"),
    ]
    valuation = materialize(
        make_book(spark, trades, [quote(7, "A", 110), quote(8, "A", 300)]).valuation,
        "costs",
    )
    is_last_day = dayofmonth("date") == 8
    last_day_rows = to_rounded_tuples(
        valuation.filter(is_last_day),
        "account",
        "buy_price",
        "profit_money",
        "profit_percent",
    )
    assert last_day_rows == [("negative", -500, 2000, -400), ("zero", 0, 1500, None)]
    assert values(
        reports.portfolio_return_curve(valuation).filter(is_last_day), "profit"
    ) == [-400, None]
    assert reports.daily_return_by_type(valuation).filter(is_last_day).isEmpty()
    assert to_rounded_tuples(
        reports.holdings_summary(valuation), "account", "last_profit"
    ) == [("negative", -400), ("zero", 10)]


def test_valuation_excludes_short_and_closed_positions(spark):
    trades = [
        trade(1, "A", -5, 10),
        trade(3, "A", 8, 10),
        trade(5, "A", -3, 10),
        trade(6, "B", 1, 1),
        trade(6, "B", -1, 1),
    ]
    book = make_book(spark, trades)
    assert to_rounded_tuples(book.valuation, "isin", "date", "quantity") == [
        ("A", 3, 3),
        ("A", 4, 3),
    ]
    assert to_rounded_tuples(
        reports.get_latest_snapshot(book.closing_valuation), "isin", "date"
    ) == [("A", 4)]


def test_valuation_uses_most_recently_traded_figi_per_security(spark):
    trades = [trade(3, "A", 1, 10, figi="Y"), trade(5, "A", 2, 10, figi="X")]
    trades += [trade(7, "A", 1, 10, figi="X"), trade(7, "A", 4, 10, figi="Y")]
    positions = to_rounded_tuples(
        make_book(spark, trades).valuation, "date", "figi", "quantity"
    )
    assert positions == [
        (3, "Y", 1),
        (4, "Y", 1),
        (5, "X", 2),
        (6, "X", 2),
        (7, "X", 3),
        (7, "Y", 5),
        (8, "Y", 5),
    ]


def test_undefined_correlations_are_null_in_matrix_and_excluded_from_pairs(spark):
    trades = [
        trade(1, "A", 1, 10),
        trade(4, "A", -1, 10),
        trade(1, "B", 1, 10),
        trade(8, "C", 1, 10),
    ]
    quotes = [
        quote(1, "A", 10),
        quote(2, "A", 12),
        quote(1, "B", None, BONDS),
        quote(8, "C", 11, GOLD),
    ]
    returns = materialize(
        reports.daily_return_by_type(make_book(spark, trades, quotes).valuation),
        "returns",
    )
    assert set(values(returns.filter(col("asset_type") == BONDS), "profit")) == {0}
    assert reports.correlation_pairs(returns).isEmpty()
    equities_df = reports.correlation_matrix(returns).filter(col("type_1") == EQUITIES)
    assert values(equities_df, "type_2", "days", "correlation") == [
        (EQUITIES, 3, 1.0),
        (GOLD, 0, None),
        (BONDS, 3, None),
    ]


def test_extreme_amounts_do_not_affect_other_accounts(spark):
    extreme_value = 999_999_999_999
    trades = [
        trade(day, "A", extreme_value, 999_999, account="huge") for day in (7, 8)
    ] + [trade(8, "A", 1, 10)]
    valuation = make_book(
        spark, trades, [quote(7, "A", extreme_value), quote(8, "A", 11)]
    ).valuation
    assert ("a", 8, 10) in to_rounded_tuples(
        reports.portfolio_return_curve(valuation), "account", "date", "profit"
    )
