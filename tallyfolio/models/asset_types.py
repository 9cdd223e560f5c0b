"""Asset type classification from price history, for funds whose pages don't state a type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    count,
    count_distinct,
    crc32,
    desc,
    get,
    last,
    lit,
    log,
    percentile,
    signum,
    trim,
    when,
)

from tallyfolio.functions.numbers import zero_if_null, ratio
from tallyfolio.functions.statistics import pearson
from tallyfolio.models.training import (
    repartition_deterministically,
    with_feature_vector,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.storage.scratch import materialize

# One in this many securities, selected by a checksum of the ISIN, is held out for evaluation.
HOLD_OUT_EVERY = 5

# Returns are clipped to this multiple of the typical return, so a few bad prices can't distort the features.
MAX_LOG_RETURN = 5

# Added to the median absolute return, which is 0 for a price that rarely changes.
MIN_TYPICAL_RETURN = 1e-4

# Model size is quadratic in the number of classes, so cap them in case the label column contains free text.
MAX_TYPES = 100


def predict_asset_types(
    daily_prices: DataFrame, min_prices: int = 30, max_types: int = MAX_TYPES
) -> DataFrame:
    """Return the known and predicted type of every security with at least ``min_prices`` valid prices.

    The model is a logistic regression on the magnitude and mean sign of a security's daily returns and on their
    correlation with each type's average return. Held-out labels never leak into it. Training and predictions are
    limited to the ``max_types`` most frequent types, with ties broken by name.
    """
    returns = materialize(_build_labelled_returns(daily_prices, min_prices), "moves")
    type_counts = (
        returns.dropna(subset=["training_type"])
        .groupBy("training_type")
        .agg(count_distinct("isin").alias("size"))
    )
    # Collect the types because the classifier needs numeric label indices.
    type_counts = type_counts.orderBy(desc("size"), "training_type").take(max_types)
    types = [row["training_type"] for row in type_counts]
    output_cols = ["isin", "known_type", "held_out"]
    if len(types) < 2:
        only_type = lit(types[0] if types else None).cast("string")
        return (
            returns.select(*output_cols)
            .distinct()
            .withColumn("predicted_type", only_type)
        )

    features = materialize(_build_features(returns, types), "behaviour")
    features = with_feature_vector(
        features, [name for name in features.columns if name.startswith("trait_")]
    )
    train_df = features.filter(F.col("training_type").isin(types))
    train_df = train_df.withColumn(
        "label", array_position(lit(types), F.col("training_type")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.005, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        repartition_deterministically(
            train_df, ["isin"], sum(row["size"] for row in type_counts)
        )
    )
    predicted_type = get(lit(types), F.col("prediction").cast("int"))
    return model.transform(features).select(
        *output_cols, predicted_type.alias("predicted_type")
    )


def _build_labelled_returns(daily_prices: DataFrame, min_prices: int) -> DataFrame:
    """Return one row per valid price with its clipped log return ``move``, the ``typical_move`` and the labels."""
    date_window = Window.partitionBy("isin").orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = when(F.col("close_price") > 0, F.col("close_price").cast("double"))
    prev_price = last(price, ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    returns = daily_prices.withColumns(
        {
            "move": log(price / prev_price),
            "prices": count(price).over(full_window),
            "known_type": trim(last("asset_type", ignorenulls=True).over(full_window)),
            "held_out": crc32(F.col("isin").cast("binary")) % HOLD_OUT_EVERY == 0,
        }
    )
    log_return = F.col("move")
    clip_limit = MAX_LOG_RETURN * F.col("typical_move")
    returns = returns.withColumn(
        "typical_move",
        percentile(F.abs(log_return), 0.5).over(full_window) + MIN_TYPICAL_RETURN,
    )
    return returns.filter(price.isNotNull() & (F.col("prices") >= min_prices)).select(
        "isin",
        "date",
        "known_type",
        "held_out",
        when(~F.col("held_out"), F.col("known_type")).alias("training_type"),
        "typical_move",
        when(F.abs(log_return) > clip_limit, signum(log_return) * clip_limit)
        .otherwise(log_return)
        .alias("move"),
    )


def _build_features(returns: DataFrame, index_types: Sequence[str]) -> DataFrame:
    """Build the ``trait_`` feature columns. Each security is excluded from the type average it is compared with."""
    log_return = F.col("move")
    returns_by_type = [
        when(F.col("training_type") == name, log_return) for name in index_types
    ]
    daily_totals = returns.groupBy("date").agg(
        array(*[F.sum(col) for col in returns_by_type]).alias("sums"),
        array(*[count(col) for col in returns_by_type]).alias("counts"),
    )

    def type_correlation(i: int) -> Column:
        peer_count = F.col("counts")[i] - returns_by_type[i].isNotNull().cast("int")
        index_return = zero_if_null(
            ratio(F.col("sums")[i] - zero_if_null(returns_by_type[i]), peer_count)
        )
        return zero_if_null(
            pearson(
                log_return, when(log_return.isNotNull(), index_return), tolerance=1e-12
            )
        )

    by_security = lookup_join(returns, daily_totals, ["date"], "inner").groupBy(
        "isin", "known_type", "held_out", "training_type"
    )
    return by_security.agg(
        log(coalesce(F.max("typical_move"), lit(MIN_TYPICAL_RETURN))).alias(
            "trait_size"
        ),
        zero_if_null(avg(signum(log_return))).alias("trait_steadiness"),
        *[
            type_correlation(i).alias(f"trait_correlation_{i}")
            for i in range(len(index_types))
        ],
    )
