"""Recommendations of the securities that each account is likely to buy next.

Account and security latent factors are learned from all purchases with implicit-feedback ALS (Hu, Koren and
Volinsky, "Collaborative filtering for implicit feedback datasets", 2008). A score is the dot product of the two
factor vectors plus a popularity bias, which acts as a fallback for accounts with few purchases.

The top-k search is exact but avoids scoring every security. An account's top k in the most popular block set a
score threshold, and any other block is pruned unless its factor norms allow a score that high
(Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product", 2015).
"""

import math
import sys
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    when,
)

from tallyfolio.models.training import repartition_deterministically, get_num_partitions
from tallyfolio.operators.joins import lookup_join, repartition_for_fanout
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.operators.trades import is_buy
from tallyfolio.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTORIZATION = {
    "rank": 64,
    "regParam": 1.0,
    "alpha": 10.0,
    "maxIter": 6,
    "implicitPrefs": True,
    "seed": 0,
}

# Popularity bias of a security that every account has bought.
POPULARITY_WEIGHT = 2.0

# Scores are computed in tiles of this many accounts by this many securities.
BLOCK_SIZE = 2048

# Scores are rounded to this many decimals so that floating-point summation order can't break ties.
_SCORE_DECIMALS = 6


def recommend_securities(
    trades: DataFrame, cutoff: date, how_many: int = 10
) -> DataFrame:
    """Return each account's top ``how_many`` securities by score, excluding those it bought before ``cutoff``."""
    buys = trades.filter(is_buy() & col("isin").isNotNull() & (col("date") < cutoff))
    purchases = materialize(buys.select(*HOLDING_KEY).distinct(), "history")
    if not (num_purchases := purchases.count()):
        return purchases.select(
            "account", lit(1).alias("position"), "isin", lit(0.0).alias("score")
        )
    accounts = _index_keys(purchases, "account", "user")
    securities = _index_keys(purchases, "isin", "item")
    bought = lookup_join(
        lookup_join(purchases, accounts, ["account"]),
        securities.drop("count"),
        ["isin"],
    )
    bought = materialize(bought.select("user", "item"), "bought")

    # Every user block exchanges factors with every item block, so use the square root of the partition count.
    estimator = ALS(**FACTORIZATION).setNumBlocks(
        math.ceil(math.sqrt(get_num_partitions(num_purchases)))
    )
    model = estimator.fit(
        repartition_deterministically(
            bought, ["user", "item"], num_purchases
        ).withColumn("rating", lit(1.0))
    )
    num_accounts = accounts.count()
    users = model.userFactors.select(
        col("id").alias("user"), array_append("features", lit(1.0)).alias("factors")
    )
    items = model.itemFactors.withColumnRenamed("id", "item").join(securities, "item")
    popularity = POPULARITY_WEIGHT * col("count") / num_accounts
    items = items.select(
        "item", "count", array_append("features", popularity).alias("factors")
    )
    top_k = top_k_unpurchased_items(
        materialize(users, "tastes"), items, bought, how_many
    ).join(accounts, "user")
    return lookup_join(top_k, securities, ["item"], "inner").select(
        "account", "position", "isin", "score"
    )


def top_k_unpurchased_items(
    users: DataFrame, items: DataFrame, bought: DataFrame, how_many: int
) -> DataFrame:
    """Return each ``user``'s top ``how_many`` items by dot product of ``factors``, excluding those in ``bought``.

    Users must be indexed from 0 and have 1 as their last factor. Items are grouped into blocks (``strip``) by
    descending buyer ``count``, since less popular items tend to have smaller norms. Ties go to the lower ``item``.
    """
    items_with_keys = items.withColumns({"all": lit(0), "rarity": -col("count")})
    ranked = (
        OrderedScan.of(items_with_keys, ["all"], ["rarity", "item"])
        .running_totals(rank=lit(1))
        .rows
    )
    items = materialize(
        ranked.select("item", "factors", _block_id(col("rank") - 1).alias("strip")),
        "traits",
    )
    bought = lookup_join(bought, items.select("item", "strip"), ["item"], "inner")
    initial_top_k = materialize(
        _top_k_by_block(users.withColumn("strip", lit(0)), items, bought, how_many),
        "leading",
    )

    thresholds = initial_top_k.groupBy("user").agg(
        when(count("*") == how_many, F.min("score")).alias("bar")
    )
    bounds = items.filter(col("strip") > 0).groupBy("strip")
    bounds = bounds.agg(
        F.max(_factor_norm()).alias("norm"),
        F.max(element_at("factors", -1)).alias("constant"),
    )
    user_bounds = users.join(thresholds, "user", "left").withColumn(
        "norm", _factor_norm()
    )

    def can_reach_threshold(block: Column) -> Column:
        upper_bound = (
            col("norm") * block["norm"] + block["constant"] + 10.0**-_SCORE_DECIMALS
        )
        return col("bar").isNull() | (upper_bound >= col("bar"))

    # Item indices are 32-bit ints, so this array holds at most about a million blocks.
    user_bounds = user_bounds.withColumn(
        "strips", bounds.select(collect_list(struct("*"))).scalar()
    )
    candidates = user_bounds.select(
        "user",
        "factors",
        explode(F.filter("strips", can_reach_threshold)["strip"]).alias("strip"),
    )
    scored = initial_top_k.union(
        _top_k_by_block(materialize(candidates, "visits"), items, bought, how_many)
    )
    position = row_number().over(
        Window.partitionBy("user").orderBy(desc("score"), "item")
    )
    return scored.withColumn("position", position).filter(col("position") <= how_many)


def _index_keys(purchases: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Return each distinct ``key_col`` with its purchase ``count`` and a zero-based ``index_col`` in key order."""
    counts = purchases.groupBy(key_col).count().withColumn("all", lit(0))
    ranked = OrderedScan.of(counts, ["all"], [key_col]).running_totals(rank=lit(1)).rows
    return materialize(
        ranked.select(key_col, "count", (col("rank") - 1).cast("int").alias(index_col)),
        "numbered",
    )


def _block_id(index: Column) -> Column:
    return (index / BLOCK_SIZE).cast("int")


def _factor_norm() -> Column:
    """Return the L2 norm of ``factors``, excluding the trailing bias term."""
    latent_factors = F.slice("factors", 1, size("factors") - 1)
    return sqrt(aggregate(latent_factors, lit(0.0), lambda acc, x: acc + x * x))


def _top_k_by_block(
    candidates: DataFrame, items: DataFrame, bought: DataFrame, how_many: int
) -> DataFrame:
    """Return each user's top k per candidate ``strip``. Items and purchases are sent only to tiles that have users."""
    tile_key = ("strip", "party")
    user_block = _block_id(col("user")).alias("party")
    bought = bought.join(candidates, ["user", "strip"], "left_semi").select(
        "*", user_block
    )
    candidates = candidates.select("*", user_block)
    factors = candidates.unionByName(
        lookup_join(candidates.select(*tile_key).distinct(), items, ["strip"], "inner"),
        True,
    )
    cogrouped = (
        repartition_for_fanout(factors, *tile_key)
        .groupBy(*tile_key)
        .cogroup(repartition_for_fanout(bought, *tile_key).groupBy(*tile_key))
    )
    return cogrouped.applyInArrow(
        partial(_score_block, how_many), "user int, item int, score double"
    )


def _score_block(how_many: int, factors: pa.Table, bought: pa.Table) -> pa.Table:
    def extract_factors(id_col: str) -> tuple[np.ndarray, np.ndarray]:
        rows = factors.filter(factors[id_col].is_valid()).sort_by(id_col)
        return rows[id_col].to_numpy(), np.stack(rows["factors"].to_numpy())

    (user_ids, user_factors), (item_ids, item_factors) = extract_factors(
        "user"
    ), extract_factors("item")
    scores = (user_factors @ item_factors.T).round(_SCORE_DECIMALS)
    scores[
        np.searchsorted(user_ids, bought["user"]),
        np.searchsorted(item_ids, bought["item"]),
    ] = -np.inf
    kth = max(len(item_ids) - how_many, 0)
    threshold = np.partition(scores, kth)[:, kth, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & np.isfinite(threshold)
    user_idx, item_idx = np.nonzero(
        is_above
        | is_tied
        & (is_tied.cumsum(axis=1) <= how_many - is_above.sum(axis=1, keepdims=True))
    )
    return pa.table(
        {
            "user": user_ids[user_idx],
            "item": item_ids[item_idx],
            "score": scores[user_idx, item_idx],
        }
    )
