"""Anomaly scores for trades, based on their deviation from per-account and per-security baselines."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    when,
)

from tallyfolio.functions.numbers import zero_if_null, ratio
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.quotes import filter_valid_prices
from tallyfolio.storage.scratch import materialize

ANOMALY_FEATURES = ("account_size", "security_size", "price", "timing")

# Baseline variances are smoothed with this many pseudo-observations at these standard deviations,
# so a short history carries little weight.
PRIOR_TRADES = 5
PRIOR_SIZE_STDDEV = 1.0
PRIOR_PRICE_STDDEV = 0.02

# Minimum score for a feature to be reported as the main reason.
ANOMALY_THRESHOLD = 3

# Number of buckets per day in the timing baseline.
TIME_OF_DAY_BUCKETS = 8


def score_trade_anomalies(trades: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Score each trade on the ``ANOMALY_FEATURES``, and add a combined ``score`` and the ``main_reason``.

    Size is the log of the absolute cash amount, compared with the account's and the security's other trades.
    Price is the log ratio of the trade price to that day's close, compared with the security's other trades.
    Both are absolute z-scores. Timing is the rarity of the time-of-day bucket for the account, on a comparable
    scale. A feature that can't be computed is null and doesn't contribute to the combined score.

    Baselines support partial aggregation, so high-volume accounts and securities are reduced before the shuffle.
    The z-scores are leave-one-out, so an outlier can't mask itself by shifting its own baseline.
    """
    features = lookup_join(
        trades, filter_valid_prices(daily_prices), ["isin", "date"]
    ).select(
        "account",
        "id",
        "isin",
        "dt",
        log(F.abs("total_price")).alias("size"),
        log(ratio("unit_price", "close_price")).alias("markup"),
        floor(hour("dt") * TIME_OF_DAY_BUCKETS / 24).alias("day_part"),
    )
    features = materialize(features, "priced-trades")
    account_stats = features.groupBy("account").agg(
        _baseline_stats("size").alias("account_sizes")
    )
    security_stats = features.groupBy("isin").agg(
        _baseline_stats("size").alias("security_sizes"),
        _baseline_stats("markup").alias("markups"),
    )
    bucket_counts = features.groupBy("account", "day_part").count()
    bucket_counts = bucket_counts.withColumn(
        "busiest", F.max("count").over(Window.partitionBy("account"))
    )

    enriched = lookup_join(
        lookup_join(
            features,
            bucket_counts.join(account_stats, "account"),
            ["account", "day_part"],
        ),
        security_stats,
        ["isin"],
    )
    scored = enriched.select(
        "account",
        "id",
        "isin",
        "dt",
        _leave_one_out_zscore("size", "account_sizes", PRIOR_SIZE_STDDEV).alias(
            "account_size_score"
        ),
        _leave_one_out_zscore("size", "security_sizes", PRIOR_SIZE_STDDEV).alias(
            "security_size_score"
        ),
        _leave_one_out_zscore("markup", "markups", PRIOR_PRICE_STDDEV).alias(
            "price_score"
        ),
        sqrt(2 * log(ratio("busiest", "count"))).alias("timing_score"),
    )
    feature_scores = {name: zero_if_null(f"{name}_score") for name in ANOMALY_FEATURES}
    max_score = greatest(*feature_scores.values())
    reasons = [
        when((score == max_score) & (score >= ANOMALY_THRESHOLD), name)
        for name, score in feature_scores.items()
    ]
    combined_score = sqrt(
        reduce(add, [score * score for score in feature_scores.values()])
    )
    return scored.withColumns(
        {"score": combined_score, "main_reason": coalesce(*reasons)}
    )


def _baseline_stats(value_col: str) -> Column:
    return struct(
        count(value_col).alias("trades"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("variance"),
    )


def _leave_one_out_zscore(
    value_col: str, stats_col: str, prior_stddev: float
) -> Column:
    """Return the absolute z-score of a value against its baseline, excluding the value itself."""
    n = col(stats_col)["trades"]
    deviation = col(value_col) - col(stats_col)["mean"]
    loo_deviation = deviation * ratio(n, n - 1)
    loo_sum_squares = greatest(
        n * col(stats_col)["variance"] - deviation * loo_deviation, lit(0.0)
    )
    return F.abs(loo_deviation) / sqrt(
        (loo_sum_squares + PRIOR_TRADES * prior_stddev**2) / (n - 1 + PRIOR_TRADES)
    )
