"""Property-based valuation tests on generated portfolios."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyfolio.operators import reports
from tallyfolio.operators.positions import build_daily_positions
from tallyfolio.operators.valuation import value_positions
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF
from tallyfolio.storage.scratch import materialize
from tests.builders import make_book, quote, trade
from tests.compare import assert_same_rows

REPORT_DAY = date(2021, 5, 3)

timestamps = st.integers(0, 68).map(
    lambda days: f"{date(2021, 2, 24) + timedelta(days)} 12:00"
)
securities = st.sampled_from("AB")
trades = st.builds(
    trade,
    st.just(1),
    securities,
    st.sampled_from([-2, -1, 1, 2]),
    st.integers(1, 50),
    dt=timestamps,
    account=st.sampled_from("ab"),
)
quotes = st.builds(
    quote,
    st.just(1),
    securities,
    st.none() | st.integers(0, 50),
    st.none() | st.sampled_from("xy"),
    dt=timestamps,
)
portfolios = given(
    st.lists(trades, min_size=25, max_size=40),
    st.lists(quotes, min_size=15, max_size=40),
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def test_span_valuation_matches_daily_join_and_forward_fill(spark, odd_dir):
    book = Book.load(spark, odd_dir, AS_OF)
    assert_same_rows(
        book.valuation, value_positions(build_daily_positions(book.spans), book.quotes)
    )


@few_examples
@portfolios
def test_reports_match_with_and_without_date_expansion(spark, ledger, prices):
    book = make_book(spark, ledger, prices, as_of=REPORT_DAY)
    valuation_df = materialize(book.valuation, "days")
    assert_same_rows(book.holdings_summary, reports.holdings_summary(valuation_df))
    assert_same_rows(
        reports.get_latest_snapshot(book.closing_valuation),
        reports.get_latest_snapshot(valuation_df),
    )
    assert_same_rows(
        reports.build_purchase_markers_from_trades(
            book.trades, book.quotes, REPORT_DAY
        ),
        reports.purchase_markers(
            book.trades, valuation_df, reports.portfolio_return_curve(valuation_df)
        ),
    )


@few_examples
@portfolios
def test_valuation_is_independent_of_other_accounts_row_order_and_future_data(
    spark, ledger, prices
):
    cutoff = date(2021, 4, 20)
    past_account_trades = [
        row
        for row in reversed(ledger)
        if row["account"] == "a" and row["dt"] < str(cutoff)
    ]
    past_prices = [row for row in reversed(prices) if row["dt"] < str(cutoff)]
    full_valuation_df = make_book(spark, ledger, prices, as_of=REPORT_DAY).valuation
    assert_same_rows(
        full_valuation_df.filter((col("account") == "a") & (col("date") < cutoff)),
        make_book(spark, past_account_trades, past_prices, as_of=cutoff).valuation,
    )


@few_examples
@given(
    st.lists(trades, min_size=10),
    st.lists(st.tuples(securities, st.integers(1, 31), st.floats(0.1, 20)), max_size=3),
)
def test_stock_splits_preserve_trade_value(spark, ledger, splits):
    for row in make_book(
        spark, ledger, splits=splits, as_of=REPORT_DAY
    ).trades.collect():
        assert (
            abs(float(row["count"]) * row.unit_price + float(row.total_price))
            <= 1e-6 * row.unit_price + 1e-9
        )


def test_snapshot_candidates_keep_only_latest_date_per_account(spark):
    ledger = [
        trade(1, isin, 1, 100, account=account)
        for account in ("holds", "sold", None)
        for isin in "AB"
    ]
    ledger += [
        trade(3, "A", -1, 100, account="sold"),
        trade(5, "B", -1, 100, account="sold"),
    ]
    valuation_df = materialize(
        make_book(spark, ledger, [quote(1, "A", 110)]).valuation, "days"
    )
    assert reports.filter_snapshot_candidates(valuation_df).count() == 5
    assert_same_rows(
        reports.filter_snapshot_candidates(valuation_df),
        reports.get_latest_snapshot(valuation_df),
    )
