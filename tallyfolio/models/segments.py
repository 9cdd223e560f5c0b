"""Investor segmentation by purchase mix and sell frequency."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, get, lit, when

from tallyfolio.functions.numbers import ratio, total
from tallyfolio.models.training import (
    repartition_deterministically,
    with_feature_vector,
)
from tallyfolio.operators.trades import is_buy, is_sell
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import materialize

PROFILED_INSTRUMENT_TYPES = ("stock", "etf", "bond")
FEATURES = ("stock_share", "etf_share", "bond_share", "other_share", "sell_share")


def build_trading_profiles(trades: DataFrame) -> DataFrame:
    """Compute spending shares by instrument type and the share of sells, for each account with a paid purchase."""
    buy_amount = when(is_buy() & (col("total_price") < 0), -col("total_price"))
    category = when(
        col("instrument_type").isin(*PROFILED_INSTRUMENT_TYPES), col("instrument_type")
    ).otherwise("other")
    categories = (*PROFILED_INSTRUMENT_TYPES, "other")
    shares = [
        ratio(total(when(category == name, buy_amount)), F.sum(buy_amount)).alias(
            f"{name}_share"
        )
        for name in categories
    ]
    profiles = trades.groupBy("account").agg(
        *shares, ratio(count_if(is_sell()), count("*")).alias("sell_share")
    )
    return profiles.dropna(subset=FEATURES)


def investor_segments(
    trades: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each trading profile a k-means ``segment``, using the lowest-cost model of several seeded runs.

    Segments are numbered by centroid, in ascending order of stock share, so reruns are easy to compare.
    """
    profiles = materialize(build_trading_profiles(trades), "profiles")
    num_accounts, num_distinct = profiles.agg(
        count("*"), count_distinct(*FEATURES)
    ).first()
    if num_distinct < 2:
        return profiles.withColumn("segment", lit(0))
    features = with_feature_vector(profiles, FEATURES)
    train_df = repartition_deterministically(features, ["account"], num_accounts)
    estimators = [
        KMeans(k=min(num_segments, num_distinct), seed=seed, maxIter=100, solver="row")
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        trades.sparkSession,
        *[partial(estimator.fit, train_df) for estimator in estimators],
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    centroids = [tuple(centroid.round(9)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *profiles.columns, get(segment_ids, col("prediction")).alias("segment")
    )
