"""Dividend and coupon announcements: upcoming income, and reconciliation against the broker's payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    lead,
    least,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tallyfolio.functions.dates import previous_day, to_calendar_date, month_start
from tallyfolio.functions.numbers import sum_money, ratio, total
from tallyfolio.operators.cash import done
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import with_instruments
from tallyfolio.operators.positions import (
    HOLDING_KEY,
    split_spans_by_month,
    filter_open_positions,
)
from tallyfolio.operators.reconciliation import CASH_TOLERANCE
from tallyfolio.operators.splits import adjust_for_splits, with_split_factor
from tallyfolio.operators.trades import before
from tallyfolio.settings import INCOME_TYPES, LEDGER_CURRENCY

_PAYOUT_KEY = ["isin", "currency", "pay_date"]


def get_latest_announcements(announcements: DataFrame) -> DataFrame:
    """Return the latest announcement per security and record ``date``, excluding cancelled payouts."""
    payout_terms = struct(
        "pay_date",
        "income_type",
        "amount_per_unit",
        lower("currency").alias("currency"),
    )
    latest = announcements.dropna(subset=["isin", "record_date"]).groupBy(
        "isin", col("record_date").alias("date")
    )
    latest = latest.agg(
        max_by(payout_terms, struct("announced_at", "announcement_id")).alias("last")
    )
    return latest.select("isin", "date", "last.*").filter(col("amount_per_unit") > 0)


def build_income_calendar(
    announcements: DataFrame,
    trades: DataFrame,
    splits: DataFrame,
    rates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Project each account's pre-tax income from ``as_of`` onwards, using announcements made before that date.

    Entitlement is based on the units held at the end of the record date, even if they were sold later. Future record
    dates use the current holding. ``units`` is stated as of the record date, on the same basis as the announced
    amount. ``amount_rub`` uses the latest known FX rate, and is null if the currency has no rate.
    """
    upcoming = get_latest_announcements(
        announcements.filter(col("announced_at") < as_of)
    ).filter(col("pay_date") >= as_of)
    held_on_record_date = least("date", lit(previous_day(as_of))).between(
        col("first_day"), col("last_day")
    )
    spans = _build_long_position_spans(
        lookup_join(trades, upcoming, ["isin"], "left_semi"), as_of
    )
    entitlements = lookup_join(
        spans,
        with_split_factor(upcoming, splits),
        ["isin"],
        "inner",
        held_on_record_date,
    )
    # Small enough to broadcast: one rate per foreign currency.
    latest_rates = broadcast(
        rates.filter(col("date") == previous_day(as_of)).select("currency", "rate")
    )
    units = ratio("quantity", coalesce("factor", lit(1.0)))
    amount = units * col("amount_per_unit")
    return entitlements.join(latest_rates, "currency", "left").select(
        *HOLDING_KEY,
        col("date").alias("record_date"),
        "pay_date",
        "income_type",
        "currency",
        units.alias("units"),
        amount.alias("amount"),
        when(col("currency") == LEDGER_CURRENCY, amount)
        .otherwise(amount * col("rate"))
        .alias("amount_rub"),
    )


def get_effective_announcements(
    announcements: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest announcement per security and record ``date``, if not cancelled and due before ``as_of``.

    ``unit_price`` is the split-adjusted amount per unit, so it applies to split-adjusted quantities.
    """
    due_payouts = get_latest_announcements(announcements).filter(
        col("currency").isNotNull() & (col("pay_date") < as_of)
    )
    due_payouts = due_payouts.withColumns(
        {"unit_price": col("amount_per_unit"), "count": lit(1)}
    )
    return adjust_for_splits(due_payouts, splits).select(
        *_PAYOUT_KEY, "date", "unit_price"
    )


def aggregate_income_payments(
    operations: DataFrame, instruments: DataFrame, as_of: date
) -> DataFrame:
    """Sum the pre-tax income ``paid`` per account, security, currency and day."""
    income = before(done(operations), as_of).filter(
        col("operation_type").isin(*INCOME_TYPES)
    )
    income = (
        with_instruments(income, instruments)
        .withColumn("pay_date", to_calendar_date("dt"))
        .dropna(subset=_PAYOUT_KEY)
    )
    return income.groupBy("account", *_PAYOUT_KEY).agg(
        sum_money("payment").alias("paid")
    )


def reconcile_with_announcements(
    payments: DataFrame, announcements: DataFrame, trades: DataFrame, as_of: date
) -> DataFrame:
    """Return payout discrepancies, classified as ``unpaid``, ``unannounced``, ``not_held`` or a wrong ``amount``.

    Entitlement is based on the units held at the end of the record date.
    """
    held_on_record_date = col("date").between(col("first_day"), col("last_day"))
    announcements_with_month = announcements.withColumn("month", month_start("date"))
    entitlements = lookup_join(
        split_spans_by_month(_build_long_position_spans(trades, as_of)),
        announcements_with_month,
        ["isin", "month"],
        "inner",
        held_on_record_date,
    )
    entitlements = entitlements.groupBy("account", *_PAYOUT_KEY).agg(
        F.sum(col("quantity") * col("unit_price")).alias("expected")
    )

    announced_keys = announcements.select(
        *_PAYOUT_KEY, lit(True).alias("announced")
    ).distinct()
    joined = lookup_join(
        payments.join(entitlements, ["account", *_PAYOUT_KEY], "full"),
        announced_keys,
        _PAYOUT_KEY,
    )
    paid, expected = col("paid"), col("expected")
    discrepancy = (
        when(paid.isNull(), "unpaid")
        .when(col("announced").isNull(), "unannounced")
        .when(expected.isNull(), "not_held")
        .when(F.round(F.abs(paid - expected), 6) > float(CASH_TOLERANCE), "amount")
    )
    return joined.select(
        "account", *_PAYOUT_KEY, paid, expected, discrepancy.alias("problem")
    ).dropna(subset="problem")


def _build_long_position_spans(trades: DataFrame, as_of: date) -> DataFrame:
    """Build the date ranges with a positive ``quantity``, summed across all FIGIs and currencies of a security."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    spans = (
        trades.groupBy(*HOLDING_KEY, "date")
        .agg(total("count").alias("change"))
        .select(
            *HOLDING_KEY,
            F.sum("change").over(holding_window).alias("quantity"),
            col("date").alias("first_day"),
            date_sub(coalesce(lead("date").over(holding_window), lit(as_of)), 1).alias(
                "last_day"
            ),
        )
    )
    return filter_open_positions(spans)
