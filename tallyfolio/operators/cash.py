"""Cash and foreign currency calculations, which the rouble securities ledger does not cover."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lead,
    lit,
    struct,
    when,
)

from tallyfolio.functions.dates import (
    previous_day,
    to_calendar_date,
    explode_days,
    is_month_end,
    month_start,
)
from tallyfolio.functions.numbers import (
    as_money,
    as_quantity,
    sum_money,
    zero_if_null,
    ratio,
    total,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import with_instruments
from tallyfolio.operators.quotes import get_latest_prices
from tallyfolio.operators.splits import adjust_for_splits
from tallyfolio.operators.trades import (
    before,
    is_sell,
    is_trade,
    filter_trades,
    with_signed_counts,
)
from tallyfolio.settings import (
    BUY_TYPES,
    CURRENCY_TICKERS,
    INCOME_TYPES,
    LEDGER_CURRENCY,
)

# Maps each statement line to the operation types it aggregates. All other types go to "other".
STATEMENT_LINES = {
    "deposits": ("pay_in",),
    "withdrawals": ("pay_out",),
    "bought": BUY_TYPES,
    "sold": ("sell",),
    "income": INCOME_TYPES,
}


def done(operations: DataFrame) -> DataFrame:
    """Filter to completed operations, which are the ones that affect cash balances."""
    return operations.filter(col("status") == "done")


def _traded_currency_code() -> Column:
    """Map a row's ticker to its currency code, or to null for a security."""
    return coalesce(
        *[
            when(col("ticker") == ticker, currency)
            for ticker, currency in CURRENCY_TICKERS.items()
        ]
    )


def compute_fx_rates(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute daily rouble FX rates as the volume-weighted price, forward-filled over days without trades.

    The result has one row per currency and calendar day, regardless of the ledger size.
    """
    trades = filter_trades(before(ledger, as_of)).withColumn(
        "currency", _traded_currency_code()
    )
    trades = trades.filter(
        col("ticker").isin(*CURRENCY_TICKERS)
        & (col("count") > 0)
        & (col("total_price") != 0)
    )
    trade_day_rates = trades.groupBy("currency", col("date").alias("rate_date")).agg(
        ratio(F.sum(F.abs("total_price")), F.sum("count")).alias("rate")
    )
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_spans = trade_day_rates.withColumn(
        "last_day", date_sub(coalesce(next_rate_date, lit(as_of)), 1)
    )
    return rate_spans.select(
        "currency",
        explode_days("rate_date", "last_day").alias("date"),
        "rate_date",
        "rate",
    )


def prepare_security_trades(
    operations: DataFrame,
    instruments: DataFrame,
    splits: DataFrame,
    currencies: Collection[str],
    as_of: date,
) -> DataFrame:
    """Return the signed, split-adjusted security trades settled in any of ``currencies``."""
    completed = before(done(operations), as_of).filter(
        col("currency").isin(*currencies)
    )
    completed = completed.withColumns(
        {"count": as_quantity("quantity_executed"), "unit_price": col("price")}
    )
    security_trades = with_instruments(
        with_signed_counts(filter_trades(completed)), instruments
    ).filter(col("isin").isNotNull())
    return adjust_for_splits(security_trades, splits)


def value_foreign_holdings_in_roubles(
    trades: DataFrame, rates: DataFrame, daily_prices: DataFrame, as_of: date
) -> DataFrame:
    """Value holdings from ``prepare_security_trades`` in roubles: cost at trade-date rates, value at the latest rate."""
    cost_rub = -col("payment") * col("rate")
    # The rates are small enough to broadcast: one row per currency and day.
    holdings = trades.join(broadcast(rates), ["currency", "date"], "left").groupBy(
        "account", "isin", "currency"
    )
    holdings = holdings.agg(
        as_quantity(total("count")).alias("quantity"),
        total(cost_rub).alias("invested_rub"),
        count_if(cost_rub.isNull()).alias("unconverted"),
    ).filter(col("quantity") > 0)
    latest_rates = broadcast(rates.filter(col("date") == previous_day(as_of)))
    priced = lookup_join(holdings, get_latest_prices(daily_prices), ["isin"]).join(
        latest_rates, "currency", "left"
    )
    value_rub = col("quantity") * col("close_price") * col("rate")
    return priced.select(*holdings.columns, value_rub.alias("value_rub"))


def compute_daily_cash_positions(
    operations: DataFrame, instruments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the net ``flow`` and running ``balance`` per account and currency for each day with cash movements.

    A currency trade has two legs: the payment, and the dollars or euros bought or sold.
    """
    movements = before(done(operations), as_of).filter(col("currency").isNotNull())
    movements = with_instruments(
        movements, instruments.filter(col("ticker").isin(*CURRENCY_TICKERS))
    )
    fx_amount = col("quantity_executed").cast("decimal(26,6)")
    legs = array(
        struct("currency", col("payment").alias("amount")),
        struct(
            when(is_trade(), _traded_currency_code()).alias("currency"),
            when(is_sell(), -fx_amount).otherwise(fx_amount).alias("amount"),
        ),
    )
    entries = movements.select(
        "account", to_calendar_date("dt").alias("date"), inline(legs)
    ).filter(col("currency").isNotNull())
    daily_flows = entries.groupBy("account", "currency", "date").agg(
        sum_money("amount").alias("flow")
    )
    running_window = Window.partitionBy("account", "currency").orderBy("date")
    return daily_flows.withColumn(
        "balance", as_money(F.sum("flow").over(running_window))
    )


def build_monthly_statement(
    operations: DataFrame,
    curve: DataFrame,
    as_of: date,
    currency: str = LEDGER_CURRENCY,
) -> DataFrame:
    """Aggregate cash movements by account, month and statement line, and add the return curve's month-end values."""
    operation_type = col("operation_type")
    line_cases = [
        when(operation_type.isin(*types), name)
        for name, types in STATEMENT_LINES.items()
    ]
    line_names = [*STATEMENT_LINES, "other"]
    movements = before(done(operations), as_of).filter(col("currency") == currency)
    movements = movements.withColumns(
        {
            "month": month_start(to_calendar_date("dt")),
            "line": coalesce(*line_cases, lit("other")),
        }
    )
    monthly_cash = movements.groupBy("account", "month").agg(
        count("*").alias("operations"),
        *[
            F.sum(when(col("line") == name, col("payment"))).alias(name)
            for name in line_names
        ],
    )
    month_end_values = curve.filter(is_month_end("date")).withColumn(
        "month", month_start("date")
    )
    return monthly_cash.join(month_end_values, ["account", "month"], "full").select(
        "account",
        "month",
        zero_if_null("operations").alias("operations"),
        *[as_money(zero_if_null(name)).alias(name) for name in line_names],
        col("invested").alias("closing_invested"),
        col("profit_money").alias("closing_profit"),
    )
