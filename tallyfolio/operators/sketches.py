"""Approximate aggregations using sketches, whose size is bounded regardless of the number of accounts or trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyfolio.functions.dates import month_start

# 2 ** 14 registers give a standard error of 0.8 percent in at most 8 KB.
HLL_PRECISION = 14

# The relative rank error is at most 1 / accuracy. Each task shuffles a sketch of about this size per group.
QUANTILE_ACCURACY = 250

# With this many counters, a frequent-items sketch has a count error below 0.1 percent of the total row count.
MAX_TRACKED_SECURITIES = 4096

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_monthly_trader_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of the trading accounts per security and month."""
    monthly_groups = trades.filter(col("isin").isNotNull()).groupBy(
        "isin", month_start("date").alias("month")
    )
    # Hash the account because the sketch ignores empty strings.
    trader_sketch = hll_sketch_agg(xxhash64("account"), HLL_PRECISION)
    return monthly_groups.agg(
        count("*").alias("trades"), trader_sketch.alias("traders")
    )


def estimate_distinct_traders(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into trade counts and estimated distinct traders per security by month, year and overall."""
    month = col("month").cast("string")
    periods = sketches.withColumn(
        "period", explode(array(month.substr(1, 7), month.substr(1, 4), lit("all")))
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the estimate deterministic.
    merged_sketch = hll_union(hll_union_agg("traders"), hll_union_agg("traders"))
    return periods.groupBy("isin", "period").agg(
        F.sum("trades").alias("trades"),
        hll_sketch_estimate(merged_sketch).alias("accounts"),
    )


def estimate_return_quantiles(valuation: DataFrame) -> DataFrame:
    """Estimate the return ``QUANTILES`` of positions with positive net cash invested, per day and asset type."""
    position_groups = valuation.filter(col("buy_price") > 0).groupBy(
        "date", "asset_type"
    )
    quantiles = position_groups.agg(
        count("profit_percent").alias("positions"),
        percentile_approx(
            "profit_percent", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("spread"),
    )
    return quantiles.filter(
        col("asset_type").isNotNull() & (col("positions") > 0)
    ).select(
        "date",
        "asset_type",
        "positions",
        *[get("spread", index).alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_most_traded(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the securities with at least ``min_share`` of each month's trades, with estimated trade counts.

    The threshold is 75 percent of ``min_share``, so sketch error can neither exclude a security that reaches
    ``min_share`` nor include one below half of it.
    """
    threshold = 0.75 * min_share
    max_items_tracked = max(MAX_TRACKED_SECURITIES, round(40 / min_share))
    top_k = call_function(
        "approx_top_k", col("isin"), lit(round(2 / min_share)), lit(max_items_tracked)
    )
    monthly = trades.filter(col("isin").isNotNull()).groupBy(
        month_start("date").alias("month")
    )
    monthly = monthly.agg(count("*").alias("month_trades"), top_k.alias("frequent"))
    securities = monthly.select(
        "month", "month_trades", inline("frequent").alias("isin", "trades")
    )
    return securities.filter(col("trades") >= threshold * col("month_trades")).select(
        "month", "isin", "month_trades", "trades"
    )
