"""Portfolio reports built from a freshly computed or stored valuation.

Unpriced positions contribute cost but no profit. Every report aggregates before applying a window function, so
window partitions contain an account's asset types or tickers rather than its daily rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    rank,
    rint,
    row_number,
    struct,
    when,
)

from tallyfolio.functions.columns import last_non_null
from tallyfolio.functions.dates import span_days
from tallyfolio.functions.numbers import (
    sum_money,
    zero_if_null,
    percent,
    round_percent,
    total,
)
from tallyfolio.functions.statistics import pearson
from tallyfolio.operators import positions
from tallyfolio.operators.joins import apply_bloom_filter, lookup_join
from tallyfolio.operators.positions import HOLDING_KEY, INSTRUMENT_COLUMNS, sum_spans
from tallyfolio.operators.trades import is_buy
from tallyfolio.operators.valuation import (
    get_daily_group_keys,
    price_spans,
    value_selected_days,
)
from tallyfolio.settings import ASSET_TYPES
from tallyfolio.storage.scratch import materialize

# A series of percentage returns is treated as constant if its range is below this tolerance.
CONSTANT_SERIES_TOLERANCE = 1e-9


def get_latest_snapshot(valuation: DataFrame) -> DataFrame:
    """Return each account's rows for the latest date on which it had holdings.

    Spark applies the rank limit in every task before the shuffle, so older dates are not shuffled.
    """
    recency_rank = rank().over(Window.partitionBy("account").orderBy(desc("date")))
    return (
        valuation.withColumn("recency", recency_rank)
        .filter(col("recency") == 1)
        .drop("recency")
    )


def filter_snapshot_candidates(valuation: DataFrame) -> DataFrame:
    """Prefilter a stored valuation, without sorting, to a small subset with the same ``get_latest_snapshot`` result."""
    latest_dates = valuation.groupBy("account").agg(F.max("date").alias("date"))
    return apply_bloom_filter(valuation, latest_dates, ["account", "date"])


def compute_allocation_shares(valuation: DataFrame) -> DataFrame:
    """Compute each asset type's share of the cash invested on an account's latest date.

    ``share`` is exact and ``percent`` is rounded. Positions without an asset type are grouped under a null type.
    """
    invested_by_type = valuation.groupBy("account", "asset_type", "date").agg(
        sum_money("buy_price").alias("invested")
    )
    account_total = F.sum("invested").over(Window.partitionBy("account"))
    shares = get_latest_snapshot(invested_by_type).withColumn(
        "share", percent("invested", account_total)
    )
    return shares.withColumn("percent", round_percent("share"))


def allocation_by_type(valuation: DataFrame) -> DataFrame:
    """Return rounded shares for non-null asset types. They won't sum to 100 if any position has no asset type."""
    return (
        compute_allocation_shares(valuation)
        .filter(col("asset_type").isNotNull())
        .drop("share")
    )


def _aggregate_returns(valuation: DataFrame, *keys: str) -> DataFrame:
    totals = valuation.groupBy(*keys).agg(
        sum_money("buy_price").alias("invested"),
        sum_money("profit_money").alias("profit_money"),
    )
    return totals.withColumn("profit", percent("profit_money", "invested"))


def portfolio_return_curve(valuation: DataFrame) -> DataFrame:
    """Compute each account's invested cash, profit and percentage return for every day with holdings."""
    return _aggregate_returns(valuation, *get_daily_group_keys(valuation))


def daily_return_by_type(valuation: DataFrame) -> DataFrame:
    """Compute daily returns per account and non-null asset type, for days with a positive invested amount."""
    returns = _aggregate_returns(
        valuation, *get_daily_group_keys(valuation), "asset_type"
    )
    return returns.filter(col("asset_type").isNotNull() & (col("invested") > 0))


def return_summary_by_type(type_returns: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and latest return and the period length in days per account and asset type."""
    return type_returns.groupBy("account", "asset_type").agg(
        round_percent(F.min("profit")).alias("min_profit"),
        round_percent(F.max("profit")).alias("max_profit"),
        round_percent(max_by("profit", "date")).alias("last_profit"),
        span_days("date", "date").alias("days_period"),
    )


def return_pivot(
    type_returns: DataFrame, asset_types: Mapping[str, str] = ASSET_TYPES
) -> DataFrame:
    """Pivot returns to one row per account and day, with a column per ``asset_types`` entry and a count of the rest."""
    asset_type = col("asset_type")
    pivoted = type_returns.groupBy(get_daily_group_keys(type_returns)).agg(
        *[
            F.max(when(asset_type == label, col("profit"))).alias(name)
            for name, label in asset_types.items()
        ],
        count_if(~asset_type.isin(*asset_types.values()))
        .cast("int")
        .alias("other_types"),
    )
    return pivoted.drop("month")


def _compute_pairwise_correlations(
    type_returns: DataFrame, diagonal: bool
) -> DataFrame:
    """Correlate return levels over overlapping dates for each account's asset type pairs with ``type_1 > type_2``.

    If ``diagonal`` is true, each type is also paired with itself.
    """
    # There is one row per account, day and asset type, so each row can collect the preceding types to form pairs.
    type_window = Window.partitionBy(get_daily_group_keys(type_returns)).orderBy(
        "asset_type"
    )
    preceding_window = type_window.rowsBetween(
        Window.unboundedPreceding, 0 if diagonal else -1
    )
    preceding_returns = collect_list(struct("asset_type", "profit")).over(
        preceding_window
    )
    if "month" not in type_returns.columns:
        # Rows per account are bounded by asset types times calendar days, and all later steps reuse this partitioning.
        type_returns = type_returns.repartition("account")
    daily_pairs = type_returns.withColumn("partners", preceding_returns).select(
        "account",
        col("asset_type").alias("type_1"),
        col("profit").alias("profit_1"),
        inline("partners").alias("type_2", "profit_2"),
    )
    correlation = pearson("profit_1", "profit_2", CONSTANT_SERIES_TOLERANCE)
    return daily_pairs.groupBy("account", "type_1", "type_2").agg(
        when(col("type_1") == col("type_2"), rint(correlation))
        .otherwise(correlation)
        .alias("correlation"),
        count("*").cast("int").alias("days"),
    )


def correlation_pairs(type_returns: DataFrame) -> DataFrame:
    """Rank each account's asset type pairs by descending correlation, excluding undefined correlations."""
    pairs = _compute_pairwise_correlations(type_returns, diagonal=False).filter(
        col("correlation").isNotNull()
    )
    rank_window = Window.partitionBy("account").orderBy(
        F.round("correlation", 6).desc(), "type_1", "type_2"
    )
    return pairs.withColumn("position", row_number().over(rank_window))


def correlation_matrix(type_returns: DataFrame) -> DataFrame:
    """Build each account's asset type correlation matrix, one row per cell. Undefined correlations are null."""
    lower_triangle = materialize(
        _compute_pairwise_correlations(type_returns, diagonal=True), "correlations"
    )
    asset_types = lower_triangle.filter(col("type_1") == col("type_2"))
    cells = asset_types.select("account", "type_1").join(
        asset_types.select("account", "type_2"), "account"
    )
    cells = cells.withColumns(
        {"later": greatest("type_1", "type_2"), "earlier": least("type_1", "type_2")}
    )
    correlations = lower_triangle.withColumnsRenamed(
        {"type_1": "later", "type_2": "earlier"}
    )
    return cells.join(correlations, ["account", "later", "earlier"], "left").select(
        "account", "type_1", "type_2", zero_if_null("days").alias("days"), "correlation"
    )


def active_ticker_history(
    history: DataFrame, snapshot: DataFrame, daily_prices: DataFrame | None = None
) -> DataFrame:
    """Return all rows, including earlier holding periods, for the tickers in each account's latest ``snapshot``.

    ``snapshot`` comes from ``get_latest_snapshot``. ``history`` is either a valuation or spans to be priced from
    ``daily_prices``. Spans are flagged while the rows are still narrow but filtered only after pricing, because a
    security's prices are forward-filled across its tickers.
    """
    join_keys = ["account", "ticker"]
    if daily_prices is None:
        return lookup_join(history, snapshot.select(join_keys), join_keys, "left_semi")
    active_tickers = (
        snapshot.select(join_keys).distinct().withColumn("is_active", lit(True))
    )
    return (
        price_spans(lookup_join(history, active_tickers, join_keys), daily_prices)
        .filter("is_active")
        .drop("is_active")
    )


def count_holding_days(spans: DataFrame) -> DataFrame:
    """Count holding days per account and ticker, both including gaps (``days``) and excluding them (``days_held``)."""
    held_spans = sum_spans(spans, ["account", "ticker"], positions=lit(1)).filter(
        col("positions") > 0
    )
    return held_spans.groupBy("account", "ticker").agg(
        F.min("first_day").alias("first_date"),
        F.max("last_day").alias("last_date"),
        span_days("first_day", "last_day").alias("days"),
        F.sum(datediff("last_day", "first_day") + 1).cast("int").alias("days_held"),
    )


def holdings_summary(valuation: DataFrame) -> DataFrame:
    """Summarize quantity, cost, return range and age for each ticker held on an account's latest date.

    Earlier holding periods of the ticker are included. ``position`` ranks the holdings by cash invested.
    """
    date_columns = dict.fromkeys(("first_day", "last_day"), col("date"))
    profit_columns = dict.fromkeys(
        ("min_profit", "max_profit", "last_profit"), col("profit_percent")
    )
    return summarize_holdings_from_spans(
        valuation.withColumns(date_columns | profit_columns)
    )


def summarize_holdings_from_spans(spans: DataFrame) -> DataFrame:
    """Compute ``holdings_summary`` from ``value_spans`` output, so callers can skip generating daily rows.

    Spans are first aggregated per instrument, where dates are unique and the aggregation buffers are fixed-size.
    This lets Spark use hash aggregation instead of sort aggregation.
    """
    latest_columns = ("quantity", "buy_price", "avg_price")
    priced_date = when(col("last_profit").isNotNull(), col("last_day"))
    instrument_stats = spans.groupBy("account", *INSTRUMENT_COLUMNS).agg(
        *[max_by(name, "last_day").alias(name) for name in latest_columns],
        F.min("min_profit").alias("min_profit"),
        F.max("max_profit").alias("max_profit"),
        max_by("last_profit", priced_date).alias("last_profit"),
        F.max(priced_date).alias("last_priced"),
        F.min("first_day").alias("first_date"),
        F.max("last_day").alias("last_date"),
    )
    tie_breakers = ("figi", "instrument_type", "isin")
    ticker_stats = instrument_stats.groupBy("account", "ticker").agg(
        max_by(struct(*latest_columns), struct("last_date", *tie_breakers)).alias(
            "last"
        ),
        F.min("min_profit").alias("min_profit"),
        F.max("max_profit").alias("max_profit"),
        last_non_null("last_profit", struct("last_priced", *tie_breakers)).alias(
            "last_profit"
        ),
        span_days("first_date", "last_date").alias("days"),
        F.max("last_date").alias("date"),
    )
    rank_window = Window.partitionBy("account").orderBy(
        desc("last.buy_price"), "ticker"
    )
    return get_latest_snapshot(ticker_stats).select(
        "account",
        "ticker",
        col("last.quantity").alias("cnt"),
        "last.buy_price",
        "last.avg_price",
        "min_profit",
        "max_profit",
        "last_profit",
        "days",
        row_number().over(rank_window).alias("position"),
    )


def filter_held_purchases(trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Keep buys of securities that the account held at the end of any day. ``holdings`` is spans or a valuation."""
    held_securities = holdings.select(*HOLDING_KEY).distinct()
    return lookup_join(
        trades.filter(is_buy()), held_securities, HOLDING_KEY, "left_semi"
    )


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Sum purchase amounts per account and day, without netting sales."""
    return purchases.groupBy("account", "date").agg(
        sum_money(-col("total_price")).alias("purchases")
    )


def purchase_markers(
    trades: DataFrame, holdings: DataFrame, curve: DataFrame
) -> DataFrame:
    """Build return curve markers for the dates in ``filter_held_purchases``, sized by percentage of the portfolio."""
    return _to_markers(
        aggregate_daily_purchases(filter_held_purchases(trades, holdings)).join(
            curve, ["account", "date"]
        )
    )


def build_purchase_markers_from_trades(
    trades: DataFrame, daily_prices: DataFrame, as_of: date
) -> DataFrame:
    """Build ``purchase_markers`` without a precomputed curve, reading trades once and valuing only purchase dates."""
    grouped_trades = trades.filter(
        col("isin").isNotNull() & (col("date") < as_of)
    ).groupBy("account", "date", *INSTRUMENT_COLUMNS)
    flows = positions.with_running_totals(
        grouped_trades.agg(
            total("count").alias("net_count"),
            total("total_price").alias("balance_change"),
            F.sum(when(is_buy(), zero_if_null(-col("total_price")))).alias("spent"),
        )
    )
    # An instrument with a null key column has no position, but its buys count if the security is held under another FIGI.
    has_complete_key = concat(*INSTRUMENT_COLUMNS).isNotNull()
    was_held = bool_or(has_complete_key & (col("quantity") > 0)).over(
        Window.partitionBy(*HOLDING_KEY)
    )
    flows = materialize(
        flows.withColumn("spent", when(was_held, col("spent"))), "flows"
    )
    purchases = (
        flows.dropna(subset="spent")
        .groupBy("account", "date")
        .agg(sum_money("spent").alias("purchases"))
    )
    priced_spans = price_spans(
        positions.filter_open_positions(
            positions.build_state_spans(flows.filter(has_complete_key), as_of)
        ),
        daily_prices,
    )
    return _to_markers(
        _aggregate_returns(
            value_selected_days(priced_spans, purchases), "account", "date", "purchases"
        )
    )


def _to_markers(curve_points: DataFrame) -> DataFrame:
    marker_size = percent("purchases", "invested")
    return curve_points.select(
        "account", "date", "purchases", "profit", marker_size.alias("marker_size")
    )
