"""Tests for income, tax, turnover and unquoted securities, using ledgers small enough to verify by hand."""

from __future__ import annotations

import pytest

from tallyfolio.operators import (
    exposure,
    lots,
    performance,
    quotes,
    reconciliation,
    reports,
    valuation,
)
from tests.builders import make_book, march_date, quote, trade, values


def dividend(day: int, account: str, amount, isin: str = "A") -> dict:
    return trade(
        day, isin, 0, 0, account=account, operation_type="dividend", total_price=amount
    )


def test_income_is_reconciled_against_the_majority_rate(spark):
    holdings = {
        "fair": 10,
        "also fair": 30,
        "short paid": 10,
        "forgotten": 5,
        "sold that day": 10,
    }
    ledger = [
        trade(1, "A", quantity, 100, account=account)
        for account, quantity in holdings.items()
    ]
    ledger += [
        trade(5, "A", -10, 100, account="sold that day"),
        trade(5, "A", 10, 100, account="bought that day"),
    ]
    payments = {
        "fair": 20,
        "also fair": 60,
        "short paid": 15,
        "sold that day": 20,
        "bought that day": 20,
    }
    book = make_book(
        spark,
        ledger + [dividend(5, account, amount) for account, amount in payments.items()],
    )
    discrepancies_df = reconciliation.reconcile_income(
        book.ledger, book.spans, book.as_of
    )
    assert values(discrepancies_df, "account", "problem", "paid", "expected") == [
        ("bought that day", "not_held", 20, None),
        ("forgotten", "unpaid", None, 10),
        ("short paid", "amount", 15, 20),
    ]


def test_payment_on_first_of_month_uses_previous_month_holdings(spark):
    purchases = [
        trade(1, "A", 1, 100, account=account, dt="2021-02-28 12:00")
        for account in "ab"
    ]
    book = make_book(spark, [*purchases, dividend(1, "a", 3)])
    discrepancies_df = reconciliation.reconcile_income(
        book.ledger, book.spans, book.as_of
    )
    assert values(discrepancies_df, "account", "problem") == [("b", "unpaid")]


def test_losses_are_carried_forward_and_never_back(spark):
    profits = {2016: 50, 2017: -80, 2018: 30, 2020: 70}
    sales = [
        trade(1, "A", -1, 100 + profit, dt=f"{year}-06-01 12:00")
        for year, profit in profits.items()
    ]
    trades_df = make_book(
        spark, [trade(1, "A", 4, 100, dt="2015-06-01 12:00"), *sales]
    ).trades
    actual = values(
        lots.compute_yearly_tax_base(lots.realized_profit_fifo(trades_df)),
        "year",
        "taxable_profit",
        "loss_carried",
    )
    assert actual == [(2016, 50, 0), (2017, 0, 80), (2018, 0, 50), (2020, 20, 0)]


def test_turnover_counts_only_replaced_holdings(spark):
    rebalancing_trades = [
        trade(1, "A", 10, 100, commission=-3),
        trade(4, "A", -5, 100, commission=-2),
        trade(4, "B", 5, 100),
    ]
    book = make_book(
        spark,
        [*rebalancing_trades, trade(1, "A", 1, 100, account="saver")],
        [quote(1, "A", 100)],
    )
    turnover_df = performance.compute_portfolio_turnover(book.trades, book.return_curve)
    assert values(
        turnover_df, "account", "average_value", "turnover", "commission_drag"
    ) == [
        ("a", 1000, 0.5, 0.005),
        ("saver", 100, 0, 0),
    ]


def test_owner_holdings_are_summed_across_deduplicated_accounts(spark):
    ledger = [
        trade(1, "A", 1, 100, account="main"),
        trade(1, "A", 3, 100, account="savings"),
        trade(1, "A", 9, 100),
    ]
    accounts_df = spark.createDataFrame(
        [("o", "main"), ("o", "main"), ("o", "savings")], "owner string, account string"
    )
    holdings_df = exposure.aggregate_owner_holdings(
        make_book(spark, ledger, [quote(2, "A", 110)]).final_valuation, accounts_df
    )
    assert values(holdings_df, *holdings_df.columns) == [("o", "A", 2, 4, 400, 40, 10)]


@pytest.fixture(scope="module")
def with_a_bond(spark):
    bond_trades = [
        trade(1, "B", 1, 900, instrument_type="bond"),
        trade(1, "B", 3, 1000, instrument_type="bond", account="b"),
    ]
    return make_book(
        spark,
        [trade(1, "A", 1, 100), *bond_trades],
        [quote(1, "A", 100), quote(2, "B", 0, None)],
    )


def test_unquoted_security_is_priced_at_vwap_across_accounts(with_a_bond):
    implied_df = quotes.derive_trade_implied_quotes(
        with_a_bond.trades, with_a_bond.quotes
    )
    assert values(implied_df, *implied_df.columns) == [
        ("B", march_date(1), 975, "Облигации")
    ]


def test_allocation_includes_bonds_with_implied_quotes(with_a_bond):
    implied_df = quotes.derive_trade_implied_quotes(
        with_a_bond.trades, with_a_bond.quotes
    )
    priced_df = valuation.price_spans(
        with_a_bond.spans, quotes.replace_histories(with_a_bond.quotes, implied_df)
    )
    allocation_df = reports.allocation_by_type(
        valuation.value_period_ends(priced_df)
    ).filter("account = 'a'")
    assert values(allocation_df, "asset_type", "date", "percent") == [
        ("Акции", march_date(8), 10),
        ("Облигации", march_date(8), 90),
    ]
