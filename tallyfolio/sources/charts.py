"""Parse the quote site's price charts, which hold a security's full history as ``[epoch_ms, price]`` points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, explode, floor, get, when

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import from_epoch_millis
from tallyfolio.functions.json_text import parse_first_entry
from tallyfolio.functions.numbers import PRICE, parse_decimal
from tallyfolio.settings import ASSET_TYPES, HISTORY_START
from tallyfolio.sources.answers import parse_latest_valid_responses

_SERIES_SCHEMA = "struct<data: array<array<string>>>"


def parse_price_points() -> Column:
    """Parse the first series in the response body, or return null if the body is invalid. Later series hold volumes."""
    return parse_first_entry("body", _SERIES_SCHEMA)["data"]


def get_latest_price_series(charts: DataFrame) -> DataFrame:
    """Materialize the price points of each ISIN's latest valid chart. Superseded charts are not parsed."""

    def parse_responses(responses: DataFrame) -> DataFrame:
        parsed = with_expensive_columns(
            responses, {"content": parse_price_points()}
        ).drop("body")
        return parsed.withColumn("is_readable", col("content").isNotNull())

    return parse_latest_valid_responses(charts, "isin", parse_responses).drop(
        "fetched_at"
    )


def explode_price_series(
    series: DataFrame, date_from: date = HISTORY_START, zone: str = "UTC"
) -> DataFrame:
    """Return one row per point from ``date_from`` on, with ``dt`` as local time in ``zone``. Other columns are kept."""
    points = series.withColumn("point", explode("content")).drop("content")
    epoch_ms = floor(parse_decimal(get("point", 0), "decimal(24,6)")).cast("bigint")
    points = with_expensive_columns(
        points,
        {"epoch_ms": epoch_ms, "close_price": parse_decimal(get("point", 1), PRICE)},
    )
    return (
        points.withColumn("dt", from_epoch_millis("epoch_ms", zone))
        .filter(col("dt") >= date_from)
        .drop("point")
    )


def has_chart() -> Column:
    """Check whether a resolved security's chart is usable. The site has no bond charts, and stocks require a venue."""
    kind = col("kind")
    return kind.isin("etf", "fund") | ((kind == "stock") & (array_size("venues") > 0))


def get_chart_eligible_securities(
    securities: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Filter resolved securities to those with usable charts and join their quote attributes.

    Stocks are always classified as equities. ETFs take all attributes from their page, mutual funds only the currency.
    """
    is_stock, is_etf, is_fund = (
        col("kind") == kind for kind in ("stock", "etf", "fund")
    )
    return (
        securities.filter(has_chart())
        .join(attributes, "isin", "left")
        .select(
            "isin",
            "kind",
            when(is_stock, ASSET_TYPES["equities"])
            .when(is_etf, col("asset_type"))
            .alias("asset_type"),
            when(is_etf, col("geography")).alias("geography"),
            when(is_etf | is_fund, col("currency")).alias("currency"),
        )
    )


def build_quotes_from_series(
    securities: DataFrame,
    series: DataFrame,
    date_from: date = HISTORY_START,
    zone: str = "UTC",
) -> DataFrame:
    """Join ``get_chart_eligible_securities`` to ``get_latest_price_series``, then explode the points into quotes."""
    points = explode_price_series(series.join(securities, "isin"), date_from, zone)
    return points.select(
        "isin", "kind", "dt", "close_price", "asset_type", "geography", "currency"
    )
