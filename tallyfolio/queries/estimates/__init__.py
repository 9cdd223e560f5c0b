"""Queries that return estimates from data sketches and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.models import (
    anomalies,
    asset_types,
    dormancy,
    missing_splits,
    recommendations,
    segments,
)
from tallyfolio.operators import sketches
from tallyfolio.operators.quotes import daily_quotes
from tallyfolio.plans.book import Book
from tallyfolio.settings import AS_OF, FORECAST_FROM
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.files import overwrite_partitions
from tallyfolio.storage.scratch import create_scratch_folder


def approx_distinct_traders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write monthly trader sketches per security, and estimate distinct traders by month, by year and overall."""
    monthly_sketches = sketches.build_monthly_trader_sketches(
        Book.load(spark, data_dir, as_of).trades
    )
    path = f"{output or create_scratch_folder(spark, 'sketches')}/trader_sketches"
    return sketches.estimate_distinct_traders(
        overwrite_partitions(monthly_sketches, path, "month")
    )


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate quantiles of position returns across all accounts, per asset type and day."""
    return sketches.estimate_return_quantiles(
        Book.load(spark, data_dir, as_of).valuation
    )


def approx_most_traded(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the securities that account for roughly 1% or more of each month's trades."""
    return sketches.estimate_most_traded(Book.load(spark, data_dir, as_of).trades)


def investor_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Cluster accounts into four segments by purchase mix and sell frequency."""
    return segments.investor_segments(Book.load(spark, data_dir, as_of).trades)


def asset_type_prediction(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Predict each security's asset type from price behaviour, so reports can include unclassified funds."""
    return asset_types.predict_asset_types(
        daily_quotes(Tables(spark, data_dir)["quotes"], as_of)
    )


def security_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Recommend the ten securities each account is most likely to buy next, using all purchases before ``cutoff``."""
    return recommendations.recommend_securities(
        Book.load(spark, data_dir, cutoff).trades, cutoff
    )


def account_dormancy_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FORECAST_FROM,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return dormancy probability and outcome (no trades in the quarter from ``cutoff``) per recently active account."""
    return dormancy.predict_dormancy(Book.load(spark, data_dir, as_of).trades, cutoff)


def unusual_trade_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Score how anomalous each trade's size, price and timing are for its account and security."""
    book = Book.load(spark, data_dir, as_of)
    return anomalies.score_trade_anomalies(book.trades, book.quotes)


def suggested_splits(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Suggest stock splits missing from the split list, inferring date and ratio from trade prices and quotes."""
    book = Book.load(spark, data_dir, as_of)
    return missing_splits.suggest_splits(book.trades, book.quotes)
