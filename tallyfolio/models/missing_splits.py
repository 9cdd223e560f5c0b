"""Detection of stock splits missing from the manually maintained split list.

Quotes are adjusted for every split, but trades only for the listed ones. Before an unlisted split, a security's
trade prices are therefore a constant multiple of its quotes, and that multiple is the split ratio.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    lag,
    lead,
    log,
    sort_array,
)

from tallyfolio.functions.numbers import zero_if_null, ratio
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.quotes import filter_valid_prices

# Above the normal deviation of trade prices from the close, but below the smallest common split (3-for-2).
MIN_JUMP_RATIO = 1.4


def compute_daily_markups(trades: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Compute ``markup``, the mean log ratio of trade price to close, per security and day with trades and a quote."""
    valid_trades = trades.filter(
        (col("unit_price") > 0) & (col("unit_price") < math.inf)
    )
    trades_with_close = lookup_join(
        valid_trades, filter_valid_prices(daily_prices), ["isin", "date"], "inner"
    )
    return trades_with_close.groupBy("isin", "date").agg(
        avg(log(ratio("unit_price", "close_price"))).alias("markup")
    )


def suggest_splits(trades: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Suggest a split for each level shift in a security's daily markups, with the ``ratio`` that would remove it.

    ``date`` is the last day traded in pre-split units, so rows can be appended to the split list once the estimated
    ratio is replaced by the announced one. The split took place before ``next_traded``, which is null if there
    has been no trade since. A three-day rolling median filters out a single bad quote or trade price.
    """
    date_window = Window.partitionBy("isin").orderBy("date")
    # After its last trade a security is in current units, so the markup defaults to 0.
    next_markup = zero_if_null(lead("markup").over(date_window))
    rolling_markups = array(
        coalesce(lag("markup").over(date_window), next_markup), "markup", next_markup
    )
    smoothed = compute_daily_markups(trades, daily_prices).withColumn(
        "level", sort_array(rolling_markups)[1]
    )
    level_shifts = smoothed.select(
        "isin",
        "date",
        exp(col("level") - zero_if_null(lead("level").over(date_window))).alias(
            "ratio"
        ),
        lead("date").over(date_window).alias("next_traded"),
    )
    return level_shifts.filter(
        ~col("ratio").between(1 / MIN_JUMP_RATIO, MIN_JUMP_RATIO)
    )
