"""Reconciliation of broker records against each other and against market quotes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    log,
    max_by,
    struct,
    try_add,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import to_calendar_date, explode_days, month_start
from tallyfolio.functions.json_text import parse_json
from tallyfolio.functions.numbers import (
    as_money,
    sum_money,
    zero_if_null,
    ratio,
    parse_decimal,
    read_whole_number,
    total,
)
from tallyfolio.functions.text import normalize_broker_enum
from tallyfolio.operators.cash import done
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ledger import OPERATION_KEY, get_latest_messages
from tallyfolio.operators.positions import (
    HOLDING_KEY,
    split_spans_by_month,
    build_security_spans,
)
from tallyfolio.operators.quotes import with_next_quote_date, filter_valid_prices
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.operators.trades import before, is_trade
from tallyfolio.operators.valuation import (
    repartition_by_key_and_month,
    price_spans,
    value_days,
)
from tallyfolio.settings import COMMISSION_TYPE, INCOME_TYPES, LEDGER_CURRENCY
from tallyfolio.storage.scratch import materialize

# Maximum absolute difference (one kopeck) for two amounts to match.
CASH_TOLERANCE = Decimal("0.01")

# Maximum relative difference for two per-unit dividend or coupon rates to match.
RATE_TOLERANCE = 0.01


def reconcile_fills(feed: DataFrame) -> DataFrame:
    """Find completed trades whose exchange fills are missing or don't sum to the booked quantity or payment."""
    latest_messages = get_latest_messages(
        feed, ["status", "operation_type", "quantity_executed", "payment", "trades"]
    )
    trades = done(
        with_expensive_columns(
            latest_messages,
            {
                name: normalize_broker_enum(name)
                for name in ("status", "operation_type")
            },
        )
    )
    fills = parse_json("trades", "array<struct<price: string, quantity: string>>")
    trades = with_expensive_columns(
        trades.filter(is_trade()), {"filled": _add_up(fills)}
    ).select("*", "filled.*")
    amount_diff = F.abs(F.abs("payment") - col("filled_amount"))
    mismatch_reason = (
        when(col("fills").isNull(), "no_fills")
        .when(
            ~coalesce(col("quantity_executed") == col("filled_quantity"), lit(False)),
            "quantity",
        )
        .when(amount_diff.isNull() | (amount_diff > CASH_TOLERANCE), "amount")
    )
    return trades.select(
        *OPERATION_KEY,
        mismatch_reason.alias("problem"),
        "fills",
        "filled_quantity",
        as_money("filled_amount").alias("filled_amount"),
        "quantity_executed",
        "payment",
    ).filter(col("problem").isNotNull())


def _add_up(fills: Column) -> Column:
    """Aggregate fills into a count, total quantity and exact amount, or null if there are no fills.

    Missing prices and quantities are treated as zero.
    """

    def build_totals(count: Column, quantity: Column, amount: Column) -> Column:
        exact_amount = amount.try_cast("decimal(37,12)")
        return struct(
            count.alias("fills"),
            quantity.alias("filled_quantity"),
            exact_amount.alias("filled_amount"),
        )

    def add_fill(acc: Column, fill: Column) -> Column:
        quantity = zero_if_null(read_whole_number(fill["quantity"]))
        # These decimal precisions and scales avoid rounding in the multiplication and addition.
        amount = zero_if_null(
            parse_decimal(fill["price"], "decimal(24,12)")
        ) * quantity.try_cast("decimal(12,0)")
        return build_totals(
            acc["fills"] + 1,
            try_add(acc["filled_quantity"], quantity),
            acc["filled_amount"] + amount,
        )

    initial_totals = build_totals(lit(0), lit(0).cast("bigint"), lit(0))
    return aggregate(
        fills,
        initial_totals,
        add_fill,
        lambda result: when(result["fills"] > 0, result),
    )


def reconcile_commissions(operations: DataFrame) -> DataFrame:
    """Find days on which the commissions ``charged`` to an account differ from those ``stated`` on its operations."""
    is_charge = col("operation_type").eqNullSafe(COMMISSION_TYPE)
    daily_commissions = (
        done(operations)
        .dropna(subset=["dt", "currency"])
        .groupBy("account", to_calendar_date("dt").alias("date"), "currency")
    )
    daily_commissions = daily_commissions.agg(
        sum_money("commission", where=~is_charge).alias("stated"),
        sum_money("payment", where=is_charge).alias("charged"),
    )
    mismatches = daily_commissions.filter(col("charged") != col("stated"))
    return mismatches.withColumn("difference", as_money(col("charged") - col("stated")))


def reconcile_cash(
    operations: DataFrame, balances: DataFrame, currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Compare each account's broker-reported balance with the sum of its payments."""
    matches_currency = col("currency") == currency
    payments = done(operations).filter(matches_currency).select("account", "payment")
    entries = payments.unionByName(
        balances.filter(matches_currency).select("account", "balance"),
        allowMissingColumns=True,
    )
    account_totals = entries.groupBy("account").agg(
        as_money(F.sum("balance")).alias("reported"),
        sum_money("payment").alias("booked"),
    )
    outcome = (
        when(col("reported").isNull(), "no_balance")
        .when(F.abs("difference") <= CASH_TOLERANCE, "match")
        .otherwise("break")
    )
    difference = as_money(col("reported") - col("booked"))
    return account_totals.withColumn("difference", difference).withColumn(
        "outcome", outcome
    )


def reconcile_income(ledger: DataFrame, spans: DataFrame, as_of: date) -> DataFrame:
    """Find dividends and coupons that were unpaid, paid at an inconsistent rate, or paid to a non-holder.

    No corporate actions feed is required. Any account that held a security on the day before a payment date is
    entitled to the per-unit rate most commonly received by its holders.
    """
    payout_keys = ["isin", "date"]
    paid = col("paid")
    quantity = col("quantity")
    expected = col("expected")
    payouts = materialize(
        _join_payments_and_entitlements(before(ledger, as_of), spans), "payouts"
    )

    rate_bucket = F.round(log(ratio(paid, quantity)) / RATE_TOLERANCE).alias("band")
    bucket_stats = payouts.filter((paid > 0) & (quantity > 0)).groupBy(
        *payout_keys, rate_bucket
    )
    bucket_stats = bucket_stats.agg(
        F.count("*").alias("holders"), ratio(F.sum(paid), F.sum(quantity)).alias("rate")
    )
    modal_rates = bucket_stats.groupBy(*payout_keys).agg(
        max_by("rate", struct("holders", "band")).alias("rate")
    )

    mismatch_reason = (
        when(paid.isNull() & expected.isNotNull(), "unpaid")
        .when(quantity.isNull(), "not_held")
        .when(
            F.abs(paid - expected) > RATE_TOLERANCE * expected + CASH_TOLERANCE,
            "amount",
        )
    )
    reconciled = lookup_join(payouts, modal_rates, payout_keys).withColumn(
        "expected", quantity * col("rate")
    )
    reconciled = reconciled.select(
        *HOLDING_KEY, "date", quantity, paid, expected, mismatch_reason.alias("problem")
    )
    return reconciled.filter(col("problem").isNotNull())


def _join_payments_and_entitlements(ledger: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the amount ``paid`` and the prior-day ``quantity`` per account, security and income payment date."""
    income = ledger.filter(
        col("operation_type").isin(*INCOME_TYPES) & col("isin").isNotNull()
    )
    payments = income.groupBy(*HOLDING_KEY, to_calendar_date("dt").alias("date")).agg(
        sum_money("total_price").alias("paid")
    )
    entitlement_date = date_sub("date", 1)
    payment_dates = payments.select(
        "isin", "date", month_start(entitlement_date).alias("month")
    ).distinct()
    was_held = entitlement_date.between(col("first_day"), col("last_day"))
    entitlements = lookup_join(
        split_spans_by_month(build_security_spans(spans)),
        payment_dates,
        ["isin", "month"],
        "inner",
        where=was_held,
    )
    return payments.join(
        entitlements.select(*HOLDING_KEY, "date", "quantity"),
        [*HOLDING_KEY, "date"],
        "full",
    )


def compare_trade_price_to_close(
    trades: DataFrame, daily_prices: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compare each trade's price with the latest valid close before its date, if at most ``max_age_days`` old.

    Each close is exploded over the few days it applies to, which turns the as-of join into an equi-join.
    """
    valid_to = least("next_quoted", date_add("date", max_age_days))
    closes = with_next_quote_date(daily_prices).select(
        "isin",
        col("date").alias("quote_date"),
        "close_price",
        explode_days(date_add("date", 1), valid_to).alias("served"),
    )
    closes = closes.withColumnRenamed("served", "date")
    return lookup_join(
        trades.filter(col("isin").isNotNull()), closes, ["isin", "date"]
    ).select(
        "account",
        "id",
        "isin",
        "date",
        "operation_type",
        "unit_price",
        "quote_date",
        "close_price",
        ratio("unit_price", "close_price").alias("price_ratio"),
    )


def missing_split_suspects(
    trades: DataFrame,
    daily_prices: DataFrame,
    min_ratio: float = 0.7,
    max_ratio: float = 1.4,
) -> DataFrame:
    """Find securities and months whose exact median trade-to-close price ratio is outside ``[min_ratio, max_ratio]``.

    Nearly all ratios are in range, and only their count, minimum and maximum can affect a reported median. They
    are therefore pre-aggregated into one run before the shuffle, while each distinct outlier forms its own run.
    An ordered scan then locates the median runs, so no single task holds all trades of a high-volume security.
    """
    group_keys = ["isin", "month"]
    price_ratio = col("value")
    priced_trades = lookup_join(
        trades.filter(col("unit_price") > 0),
        filter_valid_prices(daily_prices),
        ["isin", "date"],
        "inner",
    )
    priced_trades = priced_trades.withColumns(
        {"month": month_start("date"), "value": ratio("unit_price", "close_price")}
    )
    runs = priced_trades.groupBy(
        *group_keys,
        when(price_ratio.between(min_ratio, max_ratio), min_ratio)
        .otherwise(price_ratio)
        .alias("run"),
    ).agg(
        F.count("*").alias("size"),
        F.min(price_ratio).alias("least"),
        F.max(price_ratio).alias("greatest"),
    )
    scan = OrderedScan.of(runs, group_keys, ["run"])
    in_range_count = total(when(col("run") == min_ratio, col("size")))
    trade_counts = scan.rows.groupBy(*group_keys).agg(
        F.sum("size").alias("trades"), in_range_count.alias("usual")
    )
    trade_counts = trade_counts.filter(
        (col("trades") >= 2) & (2 * col("usual") <= col("trades"))
    )
    ranked_runs = lookup_join(
        scan.running_totals(last_rank=col("size")).rows,
        trade_counts,
        group_keys,
        "inner",
    )

    def get_value_at_rank(rank: Column, bound_column: str) -> Column:
        contains_rank = rank.between(
            col("last_rank") - col("size") + 1, col("last_rank")
        )
        return F.max(when(contains_rank, col(bound_column)))

    lower_rank = ceil(col("trades") / 2)
    upper_rank = floor(col("trades") / 2) + 1
    median = (
        get_value_at_rank(lower_rank, "greatest")
        + get_value_at_rank(upper_rank, "least")
    ) / 2
    medians = ranked_runs.groupBy(*group_keys, "trades").agg(
        median.alias("median_ratio")
    )
    return medians.filter(~col("median_ratio").between(min_ratio, max_ratio))


def compute_valuation_coverage(
    spans: DataFrame, daily_prices: DataFrame, max_carried_days: int = 5
) -> DataFrame:
    """Summarize each day's valuation by price state: fresh, carried (briefly forward-filled), stale or unpriced."""
    # price_date is forward-filled with the other fields, so it records when a position's price was quoted.
    dated_prices = daily_prices.withColumn(
        "price_date", when(col("close_price").isNotNull(), col("date"))
    )
    fields = ("close_price", "asset_type", "price_date")
    valuation = value_days(
        repartition_by_key_and_month(
            price_spans(spans, dated_prices, fields), "account"
        ),
        fields,
    )
    price_age_days = datediff("date", "price_date")
    price_state = (
        when(price_age_days.isNull(), "unpriced")
        .when(price_age_days == 0, "fresh")
        .when(price_age_days <= max_carried_days, "carried")
        .otherwise("stale")
    )
    return valuation.groupBy("date", price_state.alias("price_state")).agg(
        F.count("*").alias("positions"),
        count_if(col("asset_type").isNull()).alias("untyped"),
        count_distinct("account").alias("accounts"),
        sum_money("buy_price").alias("invested"),
    )
