"""Queries over data collected from the quote site: searches, pages and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfolio import schemas
from tallyfolio.operators.instruments import get_ledger_securities
from tallyfolio.plans.book import load_feed_ledger
from tallyfolio.plans.refresh import (
    load_collected_quotes,
    refresh_quote_histories,
    resolve_securities,
)
from tallyfolio.settings import QUOTE_SITE
from tallyfolio.sources import catalogues, charts, pages
from tallyfolio.sources.folders import scan_quote_files
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.scratch import create_scratch_folder


def exact_search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogues where an ISIN search matched exactly one security, with the search timestamp."""
    return catalogues.get_exact_matches(Tables(spark, data_dir)["searches"]).drop("hit")


def search_hits(
    spark: SparkSession, data_dir: str, *, site: str = QUOTE_SITE
) -> DataFrame:
    """Return the site identifiers, name and URL of each exact match."""
    return _load_search_hits(spark, data_dir, site).drop("link", "venues")


def instrument_links(
    spark: SparkSession, data_dir: str, *, site: str = QUOTE_SITE
) -> DataFrame:
    """Return each match's raw link and absolute URL for the collector to fetch."""
    return (
        _load_search_hits(spark, data_dir, site)
        .select("isin", "kind", "link", "url")
        .dropna()
    )


def stock_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entry for each matched stock, with the venue its quotes come from."""
    return catalogues.get_catalogue_entries(_load_search_hits(spark, data_dir), "stock")


def bond_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entry for each matched bond."""
    return catalogues.get_catalogue_entries(_load_search_hits(spark, data_dir), "bond")


def fund_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entry for each matched mutual fund."""
    return catalogues.get_catalogue_entries(_load_search_hits(spark, data_dir), "fund")


def etf_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entry for each matched ETF, with its first eligible venue."""
    return catalogues.get_catalogue_entries(_load_search_hits(spark, data_dir), "etf")


def eligible_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Moscow and St Petersburg venues for each matched stock and ETF, in catalogue order."""
    return catalogues.explode_eligible_venues(_load_search_hits(spark, data_dir))


def resolve_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each searched ISIN to its first exact match, in priority order: ETF, stock, bond, fund."""
    return resolve_securities(Tables(spark, data_dir)).drop("venues")


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse asset type, geography and currency from the latest page for each ETF or fund."""
    return pages.parse_page_attributes(Tables(spark, data_dir)["instrument_pages"])


def epoch_ms_to_timestamp(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Moscow"
) -> DataFrame:
    """Convert each chart point's epoch milliseconds to a local timestamp in the exchange's time zone."""
    points = charts.explode_price_series(
        charts.get_latest_price_series(Tables(spark, data_dir)["charts"]), zone=zone
    )
    return points.select("isin", "epoch_ms", "dt", "close_price")


def chart_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the collected stock, ETF and fund charts into one table of quotes with security attributes."""
    tables = Tables(spark, data_dir)
    return load_collected_quotes(tables, resolve_securities(tables))


def stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart quotes for stocks with an eligible venue, classified as equities."""
    return _load_quotes_by_kind(spark, data_dir, "stock")


def fund_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart quotes (unit values) for mutual funds, with the currency from their pages."""
    return _load_quotes_by_kind(spark, data_dir, "fund")


def etf_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart quotes for ETFs, with asset type, geography and currency from their pages."""
    return _load_quotes_by_kind(spark, data_dir, "etf")


def union_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all quotes, tagging each with its ``source``: stored history, quote file or chart kind."""
    tables = Tables(spark, data_dir)
    stored_df = tables["quotes"].withColumn("source", lit("stored"))
    file_df = scan_quote_files(tables["quote_files"]).rows.withColumn(
        "source", lit("file")
    )
    return stored_df.unionByName(file_df).unionByName(
        chart_quotes(spark, data_dir).withColumnRenamed("kind", "source")
    )


def quote_history_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the CSV price histories of ledger securities with chart data, and return all stored quotes."""
    tables = Tables(spark, data_dir)
    securities = get_ledger_securities(load_feed_ledger(tables))
    return refresh_quote_histories(
        tables, securities, output or create_scratch_folder(spark, "refresh")
    )


def _load_search_hits(
    spark: SparkSession, data_dir: str, site: str = QUOTE_SITE
) -> DataFrame:
    return catalogues.extract_search_hits(Tables(spark, data_dir)["searches"], site)


def _load_quotes_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    resolved = resolve_securities(tables).filter(col("kind") == kind)
    return load_collected_quotes(tables, resolved).select(*schemas.QUOTES.names)
