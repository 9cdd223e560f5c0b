"""Dormancy prediction: which recently active accounts will not trade in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from tallyfolio.functions.dates import calendar_months_between
from tallyfolio.models.training import (
    repartition_deterministically,
    with_feature_vector,
)
from tallyfolio.storage.scratch import materialize


def build_activity_snapshots(
    trades: DataFrame, cutoff: date, lookback_quarters: int | None = None
) -> DataFrame:
    """Build point-in-time activity features and a ``dormant`` label per account, at ``cutoff`` and earlier quarters.

    An account has a snapshot only if it traded in the preceding quarter. Only ``dormant`` uses later data.
    """
    daily_counts = trades.groupBy("account", "date").agg(count("*").alias("trades"))
    # Each day contributes to the label of the preceding snapshot and to the features of all later ones.
    max_quarters_back = greatest(
        floor(calendar_months_between("date", lit(cutoff)) / 3) + 1, lit(0)
    )
    max_quarters_back = least(max_quarters_back, lit(lookback_quarters)).cast("int")
    daily_counts = daily_counts.withColumn(
        "quarters_back", explode(sequence(lit(0), max_quarters_back))
    )

    def snapshot_date(offset_months: int) -> Column:
        return add_months(lit(cutoff), offset_months - 3 * F.col("quarters_back"))

    def in_month_range(start_offset: int, end_offset: int) -> Column:
        return (F.col("date") >= snapshot_date(start_offset)) & (
            F.col("date") < snapshot_date(end_offset)
        )

    age_days = when(
        F.col("date") < snapshot_date(0), datediff(snapshot_date(0), "date")
    )
    snapshots = daily_counts.groupBy("account", "quarters_back").agg(
        F.sum(when(in_month_range(-3, 0), F.col("trades"))).alias("recent_trades"),
        count_if(in_month_range(-1, 0)).alias("days_in_month"),
        count_if(in_month_range(-3, 0)).alias("days_in_quarter"),
        count(age_days).alias("days_ever"),
        F.min(age_days).alias("silence"),
        F.max(age_days).alias("tenure"),
        (~bool_or(in_month_range(0, 3))).alias("dormant"),
    )
    return snapshots.filter(F.col("recent_trades") > 0)


def predict_dormancy(
    trades: DataFrame, cutoff: date, training_quarters: int | None = None
) -> DataFrame:
    """Predict the ``probability`` that an account active in the quarter before ``cutoff`` won't trade in the next.

    A logistic regression is trained on all earlier quarters, whose labels were known by ``cutoff``, or on only the
    last ``training_quarters`` to exclude older behaviour. Later trades only populate ``dormant``, the ground truth
    for evaluation. If the training data lacks either class, every account gets the Laplace-smoothed base rate.
    """
    snapshots = materialize(
        build_activity_snapshots(trades, cutoff, training_quarters), "snapshots"
    )
    # Expected number of trading days since the last trade, at the account's historical trading frequency.
    missed_days = (
        F.col("silence")
        * F.col("days_ever")
        / (F.col("tenure") - F.col("silence") + 30)
    )
    feature_cols = (
        "silence",
        "tenure",
        "days_in_month",
        "days_in_quarter",
        missed_days,
    )
    snapshots = with_feature_vector(snapshots, [log1p(col) for col in feature_cols])
    train_df = snapshots.filter(F.col("quarters_back") > 0).withColumn(
        "label", F.col("dormant").cast("double")
    )
    current_df = snapshots.filter(F.col("quarters_back") == 0)

    num_examples, num_dormant = train_df.agg(count("*"), count_if("dormant")).first()
    if 0 < num_dormant < num_examples:
        estimator = LogisticRegression(
            regParam=0.01, maxIter=50, tol=1e-5, probabilityCol="chances"
        )
        model = estimator.fit(
            repartition_deterministically(
                train_df, ["account", "quarters_back"], num_examples
            )
        )
        current_df = model.transform(current_df).withColumn(
            "probability", vector_to_array(F.col("chances"))[1]
        )
    else:
        current_df = current_df.withColumn(
            "probability", lit((num_dormant + 1) / (num_examples + 2))
        )
    return current_df.select("account", "recent_trades", "dormant", "probability")
