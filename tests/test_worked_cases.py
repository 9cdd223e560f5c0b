"""Query tests on small datasets with hand-computed results, covering ties, nulls and boundary conditions.

All dates are in 2024, and the report date is 1 July.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from tallyfolio.queries import (
    accounting,
    broker,
    exposure,
    files,
    maintenance,
    market,
    performance,
    positions,
    reports,
)
from tallyfolio.queries import ledger as booked
from tallyfolio.queries import quotes as prices
from tallyfolio.queries import reconciliation as checks
from tallyfolio.schemas import INPUT_TABLES
from tallyfolio.sources.pages import PAGE_LABELS
from tests.builders import answer, make_delivery, values, write_tables

# FIGI, ticker and ISIN are identical, except for A2 (a second FIGI for A, with no ticker) and USD.
INSTRUMENTS = [dict(figi=code, ticker=code, isin=code) for code in "ABCDEF"]
INSTRUMENTS += [dict(figi="A2", isin="A"), dict(figi="USD", ticker="USDRUB")]
JUNE_3_MS = 1_717_372_800_000
_id_counter = count()


def make_trade(day: str, figi: str, units: int, price, **fields) -> dict:
    """Build a trade record received on its trade date. Negative ``units`` indicate a sale."""
    amounts = dict(price=price, payment=-units * price, quantity_executed=abs(units))
    return (
        payment(
            day, "Sell" if units < 0 else "Buy", 0, figi=figi, instrument_type="Stock"
        )
        | amounts
        | fields
    )


def payment(day: str, kind: str | None, amount, **fields) -> dict:
    defaults = dict(
        date=f"2024-{day}T12:00:00Z",
        operation_type=kind,
        payment=amount,
        figi=None,
        instrument_type=None,
    )
    return (
        make_delivery(f"{next(_id_counter):05d}", f"2024-{day} 12:00", **defaults)
        | fields
    )


def history(isin: str, closes_by_day: dict, **fields) -> list[dict]:
    return [
        dict(isin=isin, dt=f"2024-{day}", close_price=price, **fields)
        for day, price in closes_by_day.items()
    ]


def make_june_closes(*closes) -> dict:
    return {f"06-{day:02d}": close for day, close in enumerate(closes, 1)}


def plain(value):
    if isinstance(value, datetime):
        return f"{value:%m-%d %H:%M:%S}"
    return (
        f"{value:%m-%d}"
        if isinstance(value, date)
        else float(value) if isinstance(value, Decimal) else value
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables and returns an assertion helper for a query's sorted rows."""

    def write_inputs(feed=(), quotes=(), **tables):
        inputs = dict(
            raw_operations=feed, quotes=quotes, instruments=INSTRUMENTS, **tables
        )
        input_dir = write_tables(
            tmp_path / "in", **dict.fromkeys(INPUT_TABLES, ()) | inputs
        )

        def check(query, *expected: tuple, columns: str = "*", **query_kwargs) -> None:
            result_df = query(spark, input_dir, **query_kwargs).select(*columns.split())
            actual = [
                tuple(map(plain, row)) for row in values(result_df, *result_df.columns)
            ]
            assert actual == [pytest.approx(row, abs=1e-6) for row in expected]

        return check

    return write_inputs


def test_max_drawdown_uses_earliest_peak_and_trough(given):
    quotes = history("A", make_june_closes(100, 120, 120, 90, 90, 120, 90)) + history(
        "B", make_june_closes(100, 50, 99)
    )
    feed = [
        make_trade("06-01", isin, 1, 100, account=account)
        for account, isin in dict(a="A", b="B", c="C").items()
    ]
    given(feed, quotes + history("C", make_june_closes(100, 101)))(
        performance.max_drawdown,
        ("a", 0.25, "06-02", "06-04", "06-06"),
        ("b", 0.5, "06-01", "06-02", None),
        ("c", 0, None, None, None),
    )


def test_value_at_risk_counts_tied_losses_and_missing_returns(given):
    # With 21 scenarios, VaR is the second-largest loss.
    quotes = history("A", make_june_closes(400, 200, 100, *[75] * 19)) + history(
        "B", make_june_closes(100, 0, 80)
    )
    feed = [
        make_trade("06-01", "A", 2, 1),
        make_trade("06-01", "B", 1, 1, account="b"),
        make_trade("06-01", "C", 1, 1, account="c"),
    ]
    given(feed, quotes)(
        exposure.value_at_risk, ("a", 150, 21, 75, 75), ("b", 80, 21, 0, 8)
    )


def test_money_weighted_return_finds_root_within_bounds(given):
    year_ago = dict(date="2023-07-01T10:00:00Z")
    feed = [
        make_trade("01-01", isin, 1, 100, account=isin, **year_ago) for isin in "ABCD"
    ]
    feed += [
        make_trade("01-01", "D", -1, 110, account="D", date="2023-09-12T10:00:00Z")
    ]
    feed += [make_trade("06-03", "A", units, 100, account="even") for units in (1, -1)]
    given(feed, history("A", {"06-28": 108}) + history("B", {"06-28": 1001}))(
        performance.money_weighted_return,
        ("A", 108, 1.08),
        ("B", 1001, None),
        ("C", 100, 1),
        ("D", 0, 1.1 ** (365 / 73)),
        ("even", 0, None),
    )


def test_time_weighted_return_is_unaffected_by_purchases(given):
    feed = [make_trade("05-30", "A", 1, 100), make_trade("06-03", "A", 9, 1)]
    check = given(
        feed, history("A", {"05-30": 100, "05-31": 110, "06-03": 55, "06-04": 66})
    )
    check(
        performance.time_weighted_return,
        ("a", "05-01", 1, 1.1, 1.1),
        ("a", "06-01", 30, 0.6, 0.66),
    )


def test_gain_attribution_uses_asset_type_as_of_each_day(given):
    quotes = history("A", {"06-27": 10, "06-28": 12}, asset_type="x") + history(
        "C", {"06-27": 10, "06-28": 9}
    )
    quotes += history("B", {"06-27": 10}) + history("B", {"06-28": 11}, asset_type="x")
    given(
        [
            make_trade("06-27", "A", 1, 1),
            make_trade("06-27", "B", 2, 1),
            make_trade("06-27", "C", 3, 1),
        ],
        quotes,
    )(
        performance.monthly_gain_attribution,
        ("a", "06-01", "unknown", -3, 1, "C"),
        ("a", "06-01", "x", 4, 2, "A"),
    )


def test_beta_requires_twenty_weekdays(given):
    # June has exactly 20 weekdays. On one of them, half of the market gains 10%.
    feed = [
        make_trade("05-31", "A", 2, 100),
        make_trade("05-31", "B", 1, 100, account="b"),
    ]
    feed += [make_trade("06-03", "B", 1, 100, account="c")]
    quotes = history("A", {"05-31": 100, "06-10": 110}) + history(
        "B", {"05-31": 100, "06-03": 100}
    )
    tracking_error = 0.05 / math.sqrt(20)
    given(feed, quotes)(
        performance.benchmark_beta,
        ("a", 20, 2, 0, tracking_error),
        ("b", 20, 0, 0, tracking_error),
    )


def test_equal_returns_share_a_rank(given):
    feed = [
        make_trade("06-28", "A", 1, price, account=account)
        for account, price in dict(a=50, b=50, c=100, gift=0).items()
    ]
    given(feed, history("A", {"06-28": 100}))(
        performance.monthly_return_ranks,
        ("a", "06-30", 100, 1, 3, 100),
        ("b", "06-30", 100, 1, 3, 100),
        ("c", "06-30", 0, 3, 3, 100 / 3),
    )


def test_statements_cover_months_with_only_cash_or_only_holdings(given):
    feed = [
        payment("04-02", "PayIn", 900),
        payment("04-03", None, -1),
        payment("04-04", "PayOut", None),
    ]
    feed += [
        make_trade("05-06", "A", 3, 100),
        make_trade("05-07", "A", -1, 120),
        payment("05-08", "Coupon", 7),
    ]
    feed += [
        payment("05-09", "PayIn", 5, currency="USD"),
        payment("06-09", "PayIn", 5, status="Decline"),
    ]
    given(
        [*feed, payment("07-01", "PayIn", 5)], history("A", {"05-31": 110, "06-03": 80})
    )(
        accounting.monthly_statement,
        ("a", "04-01", 3, 900, 0, 0, 0, 0, -1, None, None),
        ("a", "05-01", 3, 0, 0, -300, 120, 7, 0, 180, 40),
        ("a", "06-01", 0, 0, 0, 0, 0, 0, 0, 180, -20),
    )


def test_usd_is_valued_at_fx_rates_derived_from_trades(given):
    fx_trades = [
        make_trade("06-28", "USD", 10, 90),
        make_trade("06-28", "USD", -30, 94),
        make_trade("06-30", "USD", 1, 100),
    ]
    purchases = [
        make_trade(day, "A", 1, 5, currency="USD") for day in ("06-27", "06-29")
    ] + [make_trade("06-29", "USD", 7, 0)]
    purchases += [make_trade("06-29", "B", 1, 2, currency="EUR")]
    check = given(fx_trades + purchases, history("A", {"06-03": 6, "06-04": 0}))
    expected_rates = [
        ("06-28", "06-28", 93),
        ("06-29", "06-28", 93),
        ("06-30", "06-30", 100),
    ]
    check(accounting.currency_rates, *[("usd", *rate) for rate in expected_rates])
    check(
        accounting.foreign_holdings_in_roubles,
        ("a", "A", "usd", 2, 465, 1, 1200),
        ("a", "B", "eur", 1, 0, 1, None),
    )
    check(
        accounting.daily_cash_positions,
        ("a", "eur", "06-29", -2, -2),
        ("a", "rub", "06-28", 1920, 1920),
        ("a", "rub", "06-29", 0, 1920),
        ("a", "rub", "06-30", -100, 1820),
        ("a", "usd", "06-27", -5, -5),
        ("a", "usd", "06-28", -20, -25),
        ("a", "usd", "06-29", 2, -23),
        ("a", "usd", "06-30", 1, -22),
    )


def test_net_worth_sums_cash_bonds_and_foreign_securities(given):
    feed = [
        payment("06-27", "PayIn", 1000),
        make_trade("06-27", "B", 2, 100),
        make_trade("06-28", "A", 1, 5, currency="USD"),
    ]
    feed += [
        make_trade("06-29", "USD", 8, 90),
        make_trade("06-30", "B", 1, 1, currency="USD"),
        make_trade("06-30", "B", -1, 110),
    ]
    given(
        [*feed, payment("06-28", "PayIn", 0, currency="CHF")],
        history("A", {"01-15": 6, "06-30": 0}),
    )(
        accounting.daily_net_worth,
        ("a", "06-27", 800, 200, 0, 1000, 0),
        ("a", "06-28", 800, 200, 0, 1000, 2),
        ("a", "06-29", 80 + 3 * 90, 200, 540, 1090, 0),
        ("a", "06-30", 190 + 2 * 90, 110, 540, 1020, 1),
    )


def test_nightly_runs_append_missing_days_using_point_in_time_data(given, tmp_path):
    cancelled = make_trade("06-03", "B", 1, 7)
    late = make_trade("06-03", "A", 5, 100) | {"received_at": "2024-06-29"}
    feed = [
        make_trade("06-04", "A", 10, 100),
        late,
        cancelled,
        cancelled | {"status": None, "received_at": "2024-06-30"},
    ]
    check = given(
        feed,
        history("A", {"06-03": 50}),
        stock_splits=[dict(isin="A", date="2024-06-30", ratio=2.0)],
    )
    backfilled_rows = [
        (f"06-{day}", "06-29", *holding)
        for day in range(15, 29)
        for holding in (("A", 10, None), ("B", 1, None))
    ]
    incremental_rows = [
        ("06-29", "06-30", "A", 15, 50),
        ("06-29", "06-30", "B", 1, None),
        ("06-30", "07-01", "A", 30, 50),
    ]
    for _ in range(2):
        check_kwargs = dict(
            columns="date as_of isin quantity close_price", output=str(tmp_path / "out")
        )
        check(
            maintenance.nightly_valuation_catch_up,
            *backfilled_rows,
            *incremental_rows,
            **check_kwargs,
        )


def test_chart_overwrites_all_initial_quotes_for_archived_ledger(given, tmp_path):
    header = "dt,operation_type,instrument_type,figi,ticker,isin,count,total_price"
    lines = [
        f"2024-06-03 10:00:00,buy,etf,{isin},{isin},{isin},1,-10" for isin in "AAB"
    ]
    ledger_csv = "\n".join(
        [
            header,
            *lines,
            "2024-07-05 10:00:00,coupon,,,,C,,",
            "never,buy,etf,D,D,D,1,-1",
        ]
    )
    check = given(
        quotes=history("A", {"06-28": 99}),
        ledger_files=[dict(file_path="a/operations.csv", content=ledger_csv)],
        quote_files=[dict(file_name="B.csv", content="dt,close_price\n2024-06-04,12")],
        searches=[answer({"total": 1, "currentResults": [{}]}, isin="A", kind="etf")],
        charts=[answer([{"data": [[JUNE_3_MS, 15]]}], isin="A")],
    )
    for _ in range(2):
        check(
            files.folder_report_run,
            ("a", "06-30", 30, 12, 40, 0, 0, 0, 2, 1, "A", 1, 2),
            output=str(tmp_path),
        )


def test_total_return_includes_closed_positions_and_income(given):
    instrument_a = dict(figi="A", instrument_type="Stock")
    feed = [
        make_trade("06-03", "A", 2, 100, commission={"value": -1}),
        make_trade("06-03", "B", 1, 10),
        make_trade("06-04", "B", -1, 15),
    ]
    feed += [
        payment("06-05", "Dividend", 10, **instrument_a),
        payment("06-05", "TaxDividend", -2, **instrument_a),
    ]
    given([*feed, make_trade("06-03", "C", 1, 7)], history("A", {"06-28": 110}))(
        accounting.total_return_with_income,
        ("a", "A", -200, 10, -2, -1, 220, 27),
        ("a", "B", 5, 0, 0, 0, 0, 5),
        ("a", "C", -7, 0, 0, 0, None, None),
    )


def test_fill_reconciliation_has_one_kopeck_tolerance(given):
    def make_trade_with_fills(operation_id: str, *fills, **fields) -> dict:
        fills_json = json.dumps(
            [dict(zip(("quantity", "price"), fill)) for fill in fills]
        )
        return (
            make_trade("06-03", "A", 2, 50, id=operation_id, trades=fills_json) | fields
        )

    feed = [
        make_trade_with_fills("fine", (1, 50), (1, 50.01)),
        make_trade_with_fills("dear", (1, 50), (1, 50.011)),
        make_trade_with_fills("short", (1,)),
    ]
    feed += [
        make_trade_with_fills("empty"),
        make_trade_with_fills("cut", trades='[{"quantity": 2'),
        make_trade_with_fills("unpaid", (1, 50), (1, 50), payment=None),
    ]
    given([*feed, make_trade_with_fills("declined", status="Decline")])(
        checks.fill_reconciliation,
        ("a", "cut", "no_fills", None, None, None, 2, -100),
        ("a", "dear", "amount", 2, 2, 100.011, 2, -100),
        ("a", "empty", "no_fills", None, None, None, 2, -100),
        ("a", "short", "quantity", 1, 1, 0, 2, -100),
        ("a", "unpaid", "amount", 2, 2, 100, 2, None),
    )


def test_cash_reconciliation_has_one_kopeck_tolerance(given):
    def make_balance_response(account: str, *balances) -> dict:
        return answer(
            {
                "payload": {
                    "currencies": [dict(currency="RUB", balance=b) for b in balances]
                }
            },
            account=account,
        )

    feed = [
        payment("06-03", "PayIn", 100, account=account, date=None) for account in "abc"
    ]
    responses = [
        make_balance_response("a", 60, "40.01"),
        make_balance_response("b", 99.989),
        make_balance_response("c", None),
        make_balance_response("d", 0),
    ]
    given(feed, balance_payloads=responses)(
        checks.cash_reconciliation,
        ("a", 100.01, 100, 0.01, "match"),
        ("b", 99.989, 100, -0.011, "break"),
        ("c", None, 100, None, "no_balance"),
        ("d", 0, 0, 0, "match"),
    )


def test_commissions_are_reconciled_by_day_and_currency(given):
    feed = [
        payment(day, None, 0, commission={"value": -3})
        for day in ("06-03", "06-04", "07-02")
    ]
    feed += [payment("06-03", "BrokerCommission", -3, commission={"value": -9})]
    feed += [payment("06-04", "BrokerCommission", -4)]
    given([*feed, payment("07-02", "BrokerCommission", -3, currency="USD")])(
        checks.commission_reconciliation,
        ("a", "06-04", "rub", -3, -4, -1),
        ("a", "07-02", "rub", -3, 0, 3),
        ("a", "07-02", "usd", 0, -3, -3),
    )


def test_income_reconciliation_uses_record_date_holdings_and_latest_announcement(given):
    common_fields = dict(
        record_date="2024-06-05",
        pay_date="2024-06-20",
        currency="rub",
        announced_at="2024-05-01",
    )
    amounts = [("A", 1), ("A", 3), ("B", 5), ("B", 0)]
    announcements = [
        dict(common_fields, announcement_id=i, isin=isin, amount_per_unit=amount)
        for i, (isin, amount) in enumerate(amounts)
    ]
    feed = [make_trade("06-05", "A", 2, 1, account=account) for account in "abc"] + [
        make_trade("06-06", "A", 2, 1, account="d")
    ]
    dividends = [("a", "A", 6.01), ("a", "B", 5), ("b", "A", 2), ("d", "A", 6)]
    feed += [
        payment("06-20", "Dividend", amount, account=account, figi=figi)
        for account, figi, amount in dividends
    ]
    given(
        feed,
        income_announcements=announcements,
        stock_splits=[dict(isin="A", date="2024-06-10", ratio=10.0)],
    )(
        checks.announced_income_reconciliation,
        ("a", "B", "rub", "06-20", 5, None, "unannounced"),
        ("b", "A", "rub", "06-20", 2, 6, "amount"),
        ("c", "A", "rub", "06-20", None, 6, "unpaid"),
        ("d", "A", "rub", "06-20", 6, None, "not_held"),
    )


def test_trade_price_is_compared_to_prior_close_within_seven_days(given):
    feed = [make_trade(day, "A", 1, 110) for day in ("05-27", "06-03", "06-04")]
    feed += [make_trade("05-29", "A", 1, 0) | {"price": None}]
    given(feed, history("A", {"05-27": 100, "05-28": 0}))(
        checks.trade_price_vs_close,
        ("05-27", None, None, None),
        ("05-29", "05-27", 100, None),
        ("06-03", "05-27", 100, 1.1),
        ("06-04", None, None, None),
        columns="date quote_date close_price price_ratio",
    )


def test_missing_split_detection_uses_median_price_ratio(given):
    prices_by_isin = dict(
        A=[100, 200],
        B=[100, 100, 900],
        C=[900],
        D=[140, 140],
        E=[70, 70],
        F=[10, 20, 0],
    )
    feed = [
        make_trade("06-03", isin, 1, price)
        for isin, trade_prices in prices_by_isin.items()
        for price in trade_prices
    ]
    check = given(
        feed, [row for isin in prices_by_isin for row in history(isin, {"06-03": 100})]
    )
    check(
        checks.missing_split_suspects, ("A", "06-01", 2, 1.5), ("F", "06-01", 2, 0.15)
    )


def test_forward_filled_price_becomes_stale_after_five_days(given):
    states = ["unpriced", "fresh", *["carried"] * 5, "stale"]
    expected = [
        (f"06-{day}", state, 1, int(day == 23), 1, 100)
        for day, state in enumerate(states, 23)
    ]
    check = given(
        [make_trade("06-23", "A", 1, 100)],
        history("A", {"06-21": 5, "06-24": 5, "06-26": None}, asset_type="x"),
    )
    check(checks.valuation_coverage, *expected)


def test_quote_gaps_must_exceed_five_days(given):
    quotes = history("A", {"06-01": 1, "06-06": 2, "06-08": 0, "06-12": 3}) + history(
        "B", {"06-26": 1, "06-01": None}
    )
    given(quotes=quotes)(
        prices.quote_gaps, ("A", "06-06", "06-12", 6, 2), ("A", "06-12", None, 19, 3)
    )


def test_quote_spikes_require_four_neighbours_and_over_twofold_deviation(given):
    quotes = history("A", make_june_closes(10, 10, 23, 12, 12)) + history(
        "B", make_june_closes(10, 20, 10, None, 5, 10, 10, 0)
    )
    check = given(quotes=quotes + history("C", make_june_closes(1, 1, 99, 1)))
    check(prices.quote_spikes, ("A", "06-03", 23, 11, 4), ("B", "06-08", 0, 10, 5))


def test_rolling_volatility_requires_twenty_returns(given):
    quotes = history("A", make_june_closes(*[1, 2] * 10, 0, 1)) + history(
        "B", make_june_closes(*[5] * 21)
    )
    quotes += history("C", make_june_closes(*[5] * 20))
    expected_volatility = math.log(2) * math.sqrt(20 / 19 * 252)
    given(quotes=quotes)(
        prices.rolling_volatility,
        ("A", "06-22", -math.log(2), expected_volatility),
        ("B", "06-21", 0, 0),
    )


def test_chart_quotes_are_parsed_by_instrument_kind_and_diffed_against_stored_quotes(
    given,
):
    def make_search_response(
        isin: str, kind: str, venue: str = "Московская Биржа"
    ) -> dict:
        return answer(
            {"total": 1, "currentResults": [{"trading_grounds": [{"name": venue}]}]},
            isin=isin,
            kind=kind,
        )

    searches = [
        make_search_response("A", "stock"),
        make_search_response("B", "etf"),
        make_search_response("C", "fund"),
        make_search_response("D", "bond"),
        make_search_response("E", "stock", "Elsewhere"),
    ]
    items = "".join(
        f"<li><span>{label}</span><div class=value>{key}</div></li>"
        for key, label in PAGE_LABELS.items()
    )
    points = [[JUNE_3_MS + 1999, 7], [JUNE_3_MS + 86_400_000, "-"], [None, 1], [0, 1]]
    charts = [
        answer([{"data": points}, {"data": [[JUNE_3_MS, 99]]}], isin="A"),
        answer("[", "2024-07-03", isin="A"),
    ]
    check = given(
        quotes=history("A", {"06-02": 6, "06-03": 8})
        + history("B", {"06-03": 7})
        + history("F", {"06-03": 1}),
        searches=searches,
        charts=charts
        + [answer([{"data": [[JUNE_3_MS, "7"]]}], isin=isin) for isin in "BCDE"],
        instrument_pages=[
            answer(f"<ul class=param_list>{items}</ul>", isin=isin) for isin in "ABC"
        ],
    )
    check(
        market.chart_quotes,
        ("A", "stock", "06-03 00:00:01", 7, "Акции", None, None),
        ("A", "stock", "06-04 00:00:00", None, "Акции", None, None),
        ("B", "etf", "06-03 00:00:00", 7, "asset_type", "geography", "currency"),
        ("C", "fund", "06-03 00:00:00", 7, None, None, "currency"),
    )
    check(
        prices.quote_revisions,
        ("A", "06-02", "removed", 6, None),
        ("A", "06-03", "repriced", 8, 7),
        ("A", "06-04", "added", None, None),
    )


def test_exposure_rollup_includes_subtotals_and_labels_nulls_as_unknown(given):
    feed = [
        make_trade("06-28", "A", 1, 100),
        make_trade("06-28", "A", 2, 100, account="b"),
        make_trade("06-28", "B", 1, 100),
    ]
    quotes = history("A", {"06-28": 110}, asset_type="x", geography="g") + history(
        "B", {"06-28": None}, asset_type="x"
    )
    given(feed, quotes)(
        exposure.exposure_rollup,
        (0, "all", "all", "all", 2, 2, 400, 30, 100),
        (1, "x", "all", "all", 2, 2, 400, 30, 100),
        (2, "x", "g", "all", 2, 1, 300, 30, 75),
        (2, "x", "unknown", "all", 1, 1, 100, 0, 25),
        (3, "x", "g", "unknown", 2, 1, 300, 30, 75),
        (3, "x", "unknown", "unknown", 1, 1, 100, 0, 25),
    )


def test_top_holders_returns_ten_but_computes_shares_over_all_holders(given):
    feed = [
        make_trade("06-28", "A", 10 if account == "k" else 1, 1, account=account)
        for account in "abcdefghijk"
    ]
    small_holders = [
        ("A", rank, account, 1, 0.05) for rank, account in enumerate("abcdefghi", 2)
    ]
    given(feed)(exposure.top_holders, ("A", 1, "k", 10, 0.5), *small_holders)


def test_concentration_of_six_securities(given):
    units = dict(A=1, B=3, C=3, D=1, E=1, F=1)
    check = given(
        [make_trade("06-28", isin, quantity, 1) for isin, quantity in units.items()],
        [row for isin in units for row in history(isin, {"06-28": 10})],
    )
    check(exposure.portfolio_concentration, ("a", 6, 100, 100 / 22, "B", 0.3, 0.9))


def test_holding_periods_end_when_position_sign_changes(given):
    position_changes = [
        ("06-01", 1),
        ("06-01", -1),
        ("06-03", 2),
        ("06-04", 3),
        ("06-05", -6),
        ("06-07", 1),
        ("06-29", 1),
    ]
    given(
        [
            make_trade(day, "A2" if units == 3 else "A", units, 1)
            for day, units in position_changes
        ]
    )(
        positions.holding_periods,
        ("a", "A", "06-03", "06-05", "long", 2, 5),
        ("a", "A", "06-05", "06-07", "short", 2, 1),
        ("a", "A", "06-29", None, "long", 2, 1),
    )


def test_cohort_retention_includes_inactive_months(given):
    feed = [
        make_trade("04-02", "A", 1, 1),
        make_trade("05-31", "A", -1, 1),
        make_trade("04-30", "USD", 1, 1, account="b"),
    ]
    given([*feed, make_trade("05-01", "A", 1, 1, account="c")])(
        positions.cohort_retention,
        ("04-01", "04-01", 2, 2, 1),
        ("04-01", "05-01", 2, 1, 0),
        ("04-01", "06-01", 2, 0, 0),
        ("05-01", "05-01", 1, 1, 1),
        ("05-01", "06-01", 1, 0, 1),
    )


def test_account_calendar_has_no_gaps(given):
    feed = [
        make_trade("06-26", "USD", 1, 1),
        make_trade("06-28", "A", 1, 1),
        make_trade("06-28", "B", 1, 1),
        make_trade("06-30", "A", -1, 1),
    ]
    expected = [
        ("06-26", 1, 0),
        ("06-27", 0, 0),
        ("06-28", 2, 2),
        ("06-29", 0, 2),
        ("06-30", 1, 1),
    ]
    given([*feed, make_trade("07-01", "A", 1, 1, account="b")])(
        positions.account_calendar, *[("a", *row) for row in expected]
    )


def test_purchase_markers_include_all_figis_of_a_held_security(given):
    feed = [
        make_trade("06-27", "A", 1, 100),
        make_trade("06-28", "A2", 1, 50),
        make_trade("06-29", "B", 1, 9),
        make_trade("06-29", "B", -1, 9),
    ]
    check = given(feed, history("A", {"06-28": 110}))
    check(
        reports.purchase_markers,
        ("a", "06-27", 100, 0, 100),
        ("a", "06-28", 50, 10, 50),
    )


def test_ledger_corrections_report_changed_fields_and_cash_impact(given):
    feed = [
        make_trade("06-03", "A", 1, 100, id=operation_id)
        for operation_id in ("changed", "removed", "same")
    ]
    fetched_operations = [
        make_trade("06-04", "A", 1, 90, id="changed"),
        feed[2],
        make_trade("06-05", "A", -1, 7, id="added"),
    ]
    check = given(
        [*feed, make_trade("06-03", "A", 1, 1, account="not fetched")],
        operation_payloads=[
            answer({"payload": {"operations": fetched_operations}}, account="a")
        ],
    )
    check(
        maintenance.ledger_corrections,
        ("a", "added", "added", None, "06-05 12:00:00", 7),
        ("a", "changed", "changed", "dt,unit_price,total_price", "06-04 12:00:00", 10),
        ("a", "removed", "removed", None, "06-03 12:00:00", 100),
    )


def test_raw_operations_preserve_source_formatting(given):
    fields_json = '"date": "2024-06-03T10:00:00", "price": 1.50, "payment": "-3e0", '
    fields_json += '"quantity": "two", "is_margin_call": false'
    body = f'{{"payload": {{"operations": [{{{fields_json}, "commission": {{"value": -0.10}}}}]}}}}'
    given(operation_payloads=[answer(body, account="a")])(
        broker.raw_operations_scan,
        ("1.50", "-3e0", "two", None, "-0.10", "false"),
        columns="price payment quantity quantity_executed commission is_margin_call",
    )


def test_feed_latency_ignores_unchanged_redeliveries(given):
    def make_redelivery(operation: dict, day: str, **overrides) -> dict:
        return operation | {"received_at": f"2024-{day}"} | overrides

    duplicated = make_trade("06-03", "A", 1, 1)
    restored = make_trade("06-03", "A", 1, 1)
    feed = [
        duplicated,
        duplicated,
        make_redelivery(duplicated, "06-20", status="DONE"),
        restored,
        make_redelivery(restored, "06-04", status="Decline"),
    ]
    check = given(
        [*feed, make_redelivery(restored, "06-05"), make_redelivery(restored, "06-20")]
    )
    check(checks.feed_delays, ("06-01", 0, 1, 1, 0, 50), ("06-01", 2, 1, 1, 1, 100))


def assert_idempotent_and_recoverable(tmp_path, check, query, *expected: tuple) -> None:
    for simulate_interruption in (False, False, True):
        if simulate_interruption:
            max(tmp_path.glob("out/*/*/*/_SUCCESS")).unlink()
        check(query, *expected, output=str(tmp_path / "out"))


def test_late_arriving_operations_restate_portfolio_curve(given, tmp_path):
    cancelled, duplicated = (
        make_trade("05-31", "A", 1, 100, account=account)
        for account in ("cancelled", "repeated")
    )
    late_operations = [
        cancelled | {"status": "Decline"},
        duplicated,
        make_trade("05-31", "A", 1, 90),
    ]
    feed = [
        make_trade("05-30", "A", 1, 100),
        cancelled,
        duplicated,
        *[row | {"received_at": "2024-06-01"} for row in late_operations],
    ]
    expected = [
        ("a", "05-31", 100, 10, 190, 30),
        ("cancelled", "05-31", 100, 10, None, None),
    ]
    check = given(feed, history("A", {"05-31": 110}))
    assert_idempotent_and_recoverable(
        tmp_path, check, maintenance.late_operation_restatement, *expected
    )


def test_new_splits_restate_holdings_including_previously_closed_positions(
    given, tmp_path
):
    feed = [
        make_trade("06-01", "A", 1, 100),
        make_trade("06-21", "A", -2, 20),
        make_trade("06-11", "A", 1, 20, account="later"),
    ]
    check = given(feed, stock_splits=[dict(isin="A", date="2024-06-10", ratio=5.0)])
    expected = ("a", "A", "06-01", "06-30", 30, 0, 3)
    assert_idempotent_and_recoverable(
        tmp_path, check, maintenance.split_restatement, expected
    )


def hit(isin: str, kind: str, total: int = 1, **fields) -> dict:
    """Build a search response. Double underscores in field names are replaced with dots."""
    search_result = {name.replace("__", "."): value for name, value in fields.items()}
    return answer(
        {"total": total, "currentResults": [search_result]}, isin=isin, kind=kind
    )


def venues(*names: str | None) -> list[dict]:
    return [
        {"name": name, "id": f"v{index}", "id.numeric": index}
        for index, name in enumerate(names)
    ]


def test_return_pivot_has_column_per_known_asset_type_and_counts_other_types(given):
    asset_types = dict(A="Акции", B="Акции", C="Золото", D="Акции ", E=None)
    quotes = [
        row
        for isin, asset_type in asset_types.items()
        for row in history(isin, {"06-29": 110}, asset_type=asset_type)
    ]
    feed = [make_trade("06-29", isin, 1, 100) for isin in "ABDE"] + [
        make_trade("06-30", "C", 1, 100)
    ]
    given(
        feed,
        quotes
        + history("B", {"06-30": 130})
        + history("C", {"06-30": 100}, asset_type="Золото"),
    )(
        reports.return_pivot,
        ("a", "06-29", 10, None, None, None, None, 1),
        ("a", "06-30", 20, None, 0, None, None, 1),
    )


def test_active_ticker_history_includes_earlier_periods_and_holding_spans_include_gaps(
    given,
):
    feed = [
        make_trade("06-20", "A", 1, 100),
        make_trade("06-22", "A", -1, 100),
        make_trade("06-30", "A", 2, 100),
    ]
    feed += [
        make_trade("06-29", "B", 1, 100),
        make_trade("06-30", "B", -1, 100),
        make_trade("06-01", "A2", 1, 100, account="no ticker"),
    ]
    round_trip_trades = [
        ("06-01", "C", 1),
        ("06-01", "D", 1),
        ("06-02", "C", -1),
        ("06-03", "D", -1),
    ]
    check = given(
        feed
        + [
            make_trade(*trade_args, 100, account="sold out")
            for trade_args in round_trip_trades
        ]
    )
    check(
        reports.active_ticker_history,
        *[("a", "A", day) for day in ("06-20", "06-21", "06-30")],
        *[("sold out", "D", day) for day in ("06-01", "06-02")],
        columns="account ticker date",
    )
    check(
        reports.holding_span_days,
        ("a", "A", "06-20", "06-30", 10, 3),
        ("a", "B", "06-29", "06-29", 0, 1),
        ("sold out", "C", "06-01", "06-01", 0, 1),
        ("sold out", "D", "06-01", "06-02", 1, 2),
    )


def test_lists_distinct_and_unresolved_ledger_instruments(given):
    feed = [
        make_trade("06-03", figi, 1, 100)
        for figi in ("A", "A", "A2", "B", "C", "USD", "unknown")
    ]
    feed += [
        make_trade("06-03", "A", 1, 100, account="b"),
        make_trade("06-03", "D", 1, 100, status="Decline"),
    ]
    check = given(
        feed,
        searches=[
            hit("A", "stock", total=2),
            hit("B", "bond"),
            hit("D", "etf", total=0),
        ],
    )
    check(booked.unresolved_instruments, ("A", 4, 2, 2, True), ("C", 1, 1, 1, False))
    check(
        booked.distinct_instruments,
        *[
            ("figi", *code_and_count)
            for code_and_count in dict(A=3, A2=1, B=1, C=1, USD=1, unknown=1).items()
        ],
        *[("isin", *code_and_count) for code_and_count in dict(A=4, B=1, C=1).items()],
    )


def test_extracts_catalogue_specific_attributes_and_filters_to_eligible_venues(given):
    moscow = "МОСКОВСКАЯ биржа"
    petersburg = "Санкт-Петербургская биржа"
    base_url = "https://quotes.example/"
    stock_venues = venues(
        "Другая биржа", None, petersburg, f"{moscow} ", moscow, moscow
    )
    check = given(
        searches=[
            hit(
                "A",
                "stock",
                id="s",
                id__numeric=7,
                name="Stock",
                url="//stocks/a/",
                trading_grounds=stock_venues,
            ),
            hit("B", "stock", trading_grounds=None),
            hit("A", "bond", id=12, document="Bond", name="not this", if_bond_link="b"),
            hit("B", "bond", total=2, id=13),
            hit(
                "C",
                "fund",
                fc_id="c",
                fc_id__numeric="1",
                fund_id="f",
                fund_id__numeric=2,
                fund_name="Old",
            ),
            hit(
                "C",
                "fund",
                fc_id="c",
                fc_id__numeric="1",
                fund_id="f",
                fund_id__numeric=2,
                fund_name="Fund",
            ),
            hit(
                "D",
                "etf",
                id="e",
                fund_id__numeric=3,
                name="ETF",
                class_link="/d",
                trading_grounds=venues(moscow),
            ),
        ]
    )
    check(
        market.stock_attributes,
        ("A", "s", "7", "Stock", f"{base_url}stocks/a", 3, petersburg, "v2", "2"),
        ("B", None, None, None, None, 0, None, None, None),
    )
    check(market.bond_attributes, ("A", "12", "Bond", f"{base_url}b"))
    check(market.fund_attributes, ("C", "c", "1", "f", "2", "Fund", None))
    check(
        market.etf_attributes,
        ("D", "e", None, None, "3", "ETF", f"{base_url}d", 1, moscow, "v0", "0"),
    )
    check(
        market.eligible_venues,
        ("A", "stock", 1, petersburg, "v2", "2"),
        ("A", "stock", 2, moscow, "v4", "4"),
        ("A", "stock", 3, moscow, "v5", "5"),
        ("D", "etf", 1, moscow, "v0", "0"),
    )


def test_union_quotes_keeps_duplicates_and_matches_columns_by_name(given):
    given(
        quotes=history("A", {"06-03": 5}, currency="RUB") * 2,
        quote_files=[
            dict(
                file_name="A.csv",
                content="currency,close_price,dt\nUSD,5,2024-06-03\n,-,2024-06-03\n,1,",
            )
        ],
        searches=[hit("A", "etf")],
        charts=[answer([{"data": [[JUNE_3_MS, 5]]}], isin=isin) for isin in "AB"],
    )(
        market.union_quotes,
        ("etf", "A", "06-03 00:00:00", 5, None),
        ("file", "A", "06-03 00:00:00", 5, "USD"),
        ("file", "A", "06-03 00:00:00", None, None),
        *[("stored", "A", "06-03 00:00:00", 5, "RUB")] * 2,
        columns="source isin dt close_price currency",
    )


def test_income_calendar_uses_latest_known_announcement_and_record_date_holdings(given):
    def make_announcement(
        isin: str,
        record_date: str,
        amount,
        announced_at: str = "06-01",
        pay_date: str = "07-01",
        currency="RUB",
    ) -> dict:
        date_fields = dict(
            record_date=f"2024-{record_date}",
            pay_date=f"2024-{pay_date}",
            announced_at=f"2024-{announced_at}",
        )
        return dict(
            announcement_id=next(_id_counter),
            isin=isin,
            amount_per_unit=amount,
            currency=currency,
            **date_fields,
        )

    feed = [
        make_trade("06-10", "A", 6, 100),
        make_trade("06-10", "A2", 4, 1, currency="USD"),
        make_trade("06-11", "A", -10, 100),
    ]
    feed += [
        make_trade("06-03", "B", 3, 100),
        make_trade("06-03", "C", -1, 100),
        make_trade("06-05", "USD", 1, 90),
    ]
    announcements = [
        make_announcement("A", "06-10", 1),
        make_announcement("A", "06-10", 2),
        make_announcement("A", "06-10", 9, announced_at="07-01"),
    ]
    announcements += [
        make_announcement("A", "06-11", 1),
        make_announcement("B", "06-04", 1, pay_date="06-30"),
        make_announcement("C", "06-20", 1),
    ]
    announcements += [
        make_announcement("B", "06-05", 1),
        make_announcement("B", "06-05", 0, announced_at="06-02"),
    ]
    announcements += [
        make_announcement("B", "06-20", 1, currency="EUR"),
        make_announcement("B", "07-20", 0.5, pay_date="07-25", currency="USD"),
    ]
    splits = [dict(isin="B", date="2024-06-20", ratio=10.0)]
    given(feed, income_announcements=announcements, stock_splits=splits)(
        accounting.income_calendar,
        ("A", "06-10", "rub", 10, 20, 20),
        ("B", "06-20", "eur", 3, 3, None),
        ("B", "07-20", "usd", 30, 15, 1350),
        columns="isin record_date currency units amount amount_rub",
    )
