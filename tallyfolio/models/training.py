"""Helpers for preparing training data for Spark ML estimators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tallyfolio.functions.columns import ColumnOrName

ROWS_PER_PARTITION = 100_000


def with_feature_vector(
    df: DataFrame, feature_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Assemble ``feature_cols``, which must be non-null, into a ``features`` vector column."""
    return df.withColumn("features", array_to_vector(array(*feature_cols)))


def get_num_partitions(row_count: int) -> int:
    """Return a partition count that depends only on the row count."""
    return max(1, math.ceil(row_count / ROWS_PER_PARTITION))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``keys`` so that the layout depends only on the data.

    A seeded estimator samples per partition, so it is reproducible only if the partitions are identical
    regardless of cluster size and input order.
    """
    return df.repartition(get_num_partitions(row_count), *keys).sortWithinPartitions(
        *keys
    )
