"""Price history operators: daily quotes, price returns, and checks for gaps, spikes and revisions."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    get,
    lag,
    lead,
    lit,
    log,
    lower,
    max_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trim,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import to_calendar_date
from tallyfolio.functions.numbers import PRICE, ratio
from tallyfolio.operators.trades import before
from tallyfolio.settings import ASSET_TYPES

QUOTE_ATTRIBUTES = ("asset_type", "geography", "currency")
QUOTE_FIELDS = ("close_price", *QUOTE_ATTRIBUTES)
TRADING_DAYS_PER_YEAR = 252


def _price_history_window() -> WindowSpec:
    """Return a per-security window ordered by date. Partition size is bounded by the number of calendar days."""
    return Window.partitionBy("isin").orderBy("date")


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per security and day, with the quote count in ``received``. Supports streaming input.

    Ties are broken by the highest price and then the greatest string values, so the result is deterministic.
    """
    latest_quotes = quotes.groupBy("isin", to_calendar_date("dt").alias("date")).agg(
        F.max(struct("dt", *QUOTE_FIELDS)).alias("last"), count("*").alias("received")
    )
    return latest_quotes.select("isin", "date", "last.*", "received")


def daily_quotes(quotes: DataFrame, as_of: date) -> DataFrame:
    """Return the closing quote for each security and day before ``as_of``."""
    return get_closing_quotes(before(quotes, as_of)).select(
        "isin", "date", *QUOTE_FIELDS
    )


def filter_valid_prices(daily_prices: DataFrame) -> DataFrame:
    """Keep only positive daily prices, which are safe to use as divisors."""
    return daily_prices.filter(col("close_price") > 0).select(
        "isin", "date", "close_price"
    )


def compute_price_returns(daily_prices: DataFrame) -> DataFrame:
    """Return each pair of consecutive valid prices and its ``price_return``, regardless of the gap between them."""
    lagged_prices = filter_valid_prices(daily_prices).withColumns(
        {
            "previous_date": lag("date").over(_price_history_window()),
            "previous_price": lag("close_price").over(_price_history_window()),
        }
    )
    lagged_prices = lagged_prices.filter(col("previous_price").isNotNull())
    return lagged_prices.withColumn(
        "price_return", ratio("close_price", "previous_price") - 1
    )


def with_next_quote_date(daily_prices: DataFrame) -> DataFrame:
    """Return valid prices with ``next_quoted``, the date of the security's next valid price."""
    return filter_valid_prices(daily_prices).withColumn(
        "next_quoted", lead("date").over(_price_history_window())
    )


def get_latest_prices(daily_prices: DataFrame) -> DataFrame:
    """Return the latest valid price for each security."""
    return (
        filter_valid_prices(daily_prices)
        .groupBy("isin")
        .agg(max_by("close_price", "date").alias("close_price"))
    )


def derive_trade_implied_quotes(
    trades: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Derive daily prices from trades for securities with no valid quotes, such as bonds.

    The price is the volume-weighted average across all accounts. The asset type is inferred from the broker's
    instrument type, which does not identify a fund's underlying assets.
    """
    instrument_type = col("instrument_type")
    priced_trades = trades.filter(
        col("isin").isNotNull() & (col("count") != 0) & (col("total_price") != 0)
    )
    asset_type = when(bool_or(instrument_type == "bond"), ASSET_TYPES["bonds"])
    implied_quotes = priced_trades.groupBy("isin", "date").agg(
        ratio(F.sum(F.abs("total_price")), F.sum(F.abs("count")))
        .try_cast(PRICE)
        .alias("close_price"),
        asset_type.when(
            bool_or(instrument_type == "stock"), ASSET_TYPES["equities"]
        ).alias("asset_type"),
    )
    return implied_quotes.join(
        filter_valid_prices(daily_prices).select("isin").distinct(), "isin", "left_anti"
    )


def replace_histories(daily_prices: DataFrame, replacements: DataFrame) -> DataFrame:
    """Overwrite the entire quote history of each security present in ``replacements``."""
    unchanged_quotes = daily_prices.join(
        replacements.select("isin").distinct(), "isin", "left_anti"
    )
    return unchanged_quotes.unionByName(replacements, allowMissingColumns=True)


def find_quote_gaps(
    daily_prices: DataFrame, as_of: date, max_days: int = 5
) -> DataFrame:
    """Find gaps longer than ``max_days`` between a valid price and the next one, or ``as_of`` if there is none."""
    gaps = with_next_quote_date(daily_prices).select(
        "isin",
        col("date").alias("last_quoted"),
        "next_quoted",
        datediff(coalesce("next_quoted", lit(as_of)), "date").alias("gap_days"),
        col("close_price").alias("last_price"),
    )
    return gaps.filter(col("gap_days") > max_days)


def find_quote_spikes(
    daily_prices: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    factor: int = 2,
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median of their neighbours.

    The median is taken over up to ``window_radius`` prices on each side.
    """
    price = col("close_price")
    neighbour_count = col("neighbours")
    neighbour_prices = array(
        *[
            lag(price, offset).over(_price_history_window())
            for offset in range(-window_radius, window_radius + 1)
            if offset
        ]
    )
    quotes = daily_prices.filter(price.isNotNull()).withColumn(
        "around", neighbour_prices
    )
    quotes = with_expensive_columns(
        quotes, {"around": sort_array(array_compact("around"))}
    )
    quotes = quotes.withColumn("neighbours", array_size("around"))
    # Compare against twice the median to keep the decimal arithmetic exact.
    twice_median = get("around", ((neighbour_count - 1) / 2).cast("int")) + get(
        "around", (neighbour_count / 2).cast("int")
    )
    is_spike = (2 * price > factor * twice_median) | (2 * factor * price < twice_median)
    return quotes.filter((neighbour_count >= min_neighbours) & is_spike).select(
        "isin",
        "date",
        "close_price",
        (twice_median.cast("double") / 2).alias("median_price"),
        "neighbours",
    )


def compute_rolling_volatility(
    daily_prices: DataFrame, window_size: int = 20
) -> DataFrame:
    """Compute the annualized standard deviation of each security's trailing ``window_size`` log returns."""
    rolling_window = _price_history_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    returns = compute_price_returns(daily_prices).select(
        "isin", "date", log(ratio("close_price", "previous_price")).alias("log_return")
    )
    returns = returns.withColumns(
        {
            "volatility": stddev_samp("log_return").over(rolling_window)
            * math.sqrt(TRADING_DAYS_PER_YEAR),
            "seen": row_number().over(_price_history_window()),
        }
    )
    return returns.filter(col("seen") >= window_size).drop("seen")


def build_attribute_history(daily_prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each security's ``QUOTE_ATTRIBUTES``. Current rows have a null ``valid_to``.

    Null values do not close a validity period. ``respelled`` flags values that differ from the previous one only in
    case or surrounding spaces. Reports match strings exactly, so even these changes move a holding to another group.
    """
    attribute_window = Window.partitionBy("isin", "attribute").orderBy("date")
    attribute_values = daily_prices.unpivot(
        ["isin", "date"], list(QUOTE_ATTRIBUTES), "attribute", "value"
    ).dropna(subset=["value"])
    attribute_values = attribute_values.withColumn(
        "previous", lag("value").over(attribute_window)
    )
    return attribute_values.filter(~col("value").eqNullSafe(col("previous"))).select(
        "isin",
        "attribute",
        "value",
        col("date").alias("valid_from"),
        date_sub(lead("date").over(attribute_window), 1).alias("valid_to"),
        lower(trim("value")).eqNullSafe(lower(trim("previous"))).alias("respelled"),
    )


def find_quote_revisions(old_quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Find daily prices added, removed or changed in ``new_quotes``, for securities present in both inputs."""

    def prepare_join_side(daily_prices: DataFrame, name: str) -> DataFrame:
        return daily_prices.select(
            "isin",
            "date",
            col("close_price").alias(f"{name}_price"),
            lit(True).alias(name),
        )

    security_window = Window.partitionBy("isin")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~col("old_price").eqNullSafe(col("new_price")), "repriced")
    )
    joined = prepare_join_side(old_quotes, "old").join(
        prepare_join_side(new_quotes, "new"), ["isin", "date"], "full"
    )
    joined = joined.withColumns(
        {
            "change": change_type,
            "shared": F.max("old").over(security_window)
            & F.max("new").over(security_window),
        }
    )
    revisions = joined.filter(col("shared") & col("change").isNotNull())
    return revisions.select("isin", "date", "change", "old_price", "new_price")
