"""The ledger-to-valuation pipeline that nearly every report builds on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfolio.functions.dates import previous_day, is_month_end
from tallyfolio.operators.ledger import build_ledger_from_feed, filter_accounts
from tallyfolio.operators.performance import daily_account_returns
from tallyfolio.operators.positions import build_holding_spans, get_holdings_on_date
from tallyfolio.operators.quotes import daily_quotes
from tallyfolio.operators.reports import (
    daily_return_by_type,
    summarize_holdings_from_spans,
    portfolio_return_curve,
)
from tallyfolio.operators.trades import prepare_trades
from tallyfolio.operators.valuation import (
    repartition_by_account_month,
    compute_overnight_moves,
    price_holdings,
    price_spans,
    value_days,
    value_period_ends,
    value_last_held_days,
    value_spans,
)
from tallyfolio.settings import LEDGER_CURRENCY
from tallyfolio.sources.tables import NamedTables, Tables
from tallyfolio.storage.scratch import materialize

# Input tables required to build a book.
FEED_TABLES = ("raw_operations", "instruments", "stock_splits", "quotes")


def load_feed_ledger(
    tables: Tables,
    currency: str = LEDGER_CURRENCY,
    accounts: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Build the ledger from the broker's feed. The ``accounts`` filter, if given, is applied at the scan."""
    return build_ledger_from_feed(
        filter_accounts(tables["raw_operations"], accounts),
        tables["instruments"],
        currency,
    )


@dataclass(frozen=True)
class Book:
    """A ledger and its ``market`` data (the ``stock_splits`` and ``quotes`` tables) at the start of ``as_of``.

    Every property is a lazy DataFrame, and tables are opened on first use. With ``stores_trades``, trades are
    materialized to scratch storage on first access, so that multiple jobs share a single ledger scan.
    ``stores_spans`` does the same for spans, so that trades are netted only once across reports.
    """

    ledger: DataFrame
    market: NamedTables
    as_of: date
    stores_trades: bool = False
    stores_spans: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        as_of: date,
        accounts: DataFrame | Sequence[str] | None = None,
    ) -> Book:
        """Load a book from the feed, split and quote tables in ``data_dir``."""
        tables = Tables(spark, data_dir)
        return cls(load_feed_ledger(tables, accounts=accounts), tables, as_of)

    @cached_property
    def trades(self) -> DataFrame:
        """Signed, split-adjusted buys and sells."""
        trades = prepare_trades(self.ledger, self.market["stock_splits"], self.as_of)
        return materialize(trades, "trades") if self.stores_trades else trades

    @cached_property
    def quotes(self) -> DataFrame:
        """One quote per security and day."""
        return daily_quotes(self.market["quotes"], self.as_of)

    @cached_property
    def spans(self) -> DataFrame:
        """Open positions, with one row per date range between trades."""
        spans = build_holding_spans(self.trades, self.as_of)
        return materialize(spans, "spans") if self.stores_spans else spans

    @cached_property
    def holdings(self) -> DataFrame:
        """The quantity per account and security on the last report day."""
        return get_holdings_on_date(self.spans, previous_day(self.as_of))

    @cached_property
    def priced_spans(self) -> DataFrame:
        """Spans joined with their quotes, a compact form of the valuation."""
        return price_spans(self.spans, self.quotes)

    @cached_property
    def valuation(self) -> DataFrame:
        """Daily mark-to-market valuation of every open position."""
        return value_days(self.priced_spans)

    @cached_property
    def valuation_by_account(self) -> DataFrame:
        """``valuation`` with a ``month`` column, partitioned so that daily totals per account need no shuffle."""
        return value_days(
            repartition_by_account_month(self.priced_spans), keep=["month"]
        )

    @cached_property
    def closing_valuation(self) -> DataFrame:
        """The subset of valuation rows needed to report on each account's last day."""
        return value_last_held_days(self.priced_spans)

    @cached_property
    def month_end_valuation(self) -> DataFrame:
        """Valuation rows for the last day of each month."""
        return value_period_ends(self.priced_spans).filter(is_month_end("date"))

    @cached_property
    def final_valuation(self) -> DataFrame:
        """Valuation rows for the last report day."""
        return value_period_ends(self.priced_spans).filter(
            col("date") == previous_day(self.as_of)
        )

    @cached_property
    def holdings_summary(self) -> DataFrame:
        """Each account's holdings with their cost and performance."""
        return summarize_holdings_from_spans(
            value_spans(price_spans(self.spans, self.quotes, ["close_price"]))
        )

    @cached_property
    def return_curve(self) -> DataFrame:
        """Each account's cash invested and profit on every day with holdings."""
        return portfolio_return_curve(self.valuation_by_account).drop("month")

    @cached_property
    def month_end_curve(self) -> DataFrame:
        """Return curve rows for the last day of each month."""
        return portfolio_return_curve(self.month_end_valuation)

    @cached_property
    def type_returns(self) -> DataFrame:
        """The return curve per account and asset type."""
        return self.type_returns_by_month.drop("month")

    @cached_property
    def type_returns_by_month(self) -> DataFrame:
        """``type_returns`` with a ``month`` column, so asset types can be compared within a day without a shuffle."""
        return daily_return_by_type(self.valuation_by_account)

    @cached_property
    def moves(self) -> DataFrame:
        """Each holding's daily gain due to price changes alone."""
        return compute_overnight_moves(price_holdings(self.spans, self.quotes))

    @cached_property
    def moves_by_account(self) -> DataFrame:
        """``moves`` with a ``month`` column, partitioned so that daily totals per account need no shuffle."""
        return compute_overnight_moves(
            repartition_by_account_month(price_holdings(self.spans, self.quotes)),
            keep=["month"],
        )

    @cached_property
    def daily_returns(self) -> DataFrame:
        """Each account's daily return, computed from ``moves_by_account``."""
        return daily_account_returns(self.moves_by_account)
