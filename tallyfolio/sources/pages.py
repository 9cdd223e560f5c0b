"""Parse investment attributes from the quote site's ETF and fund pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from tallyfolio.functions.html_text import extract_page_parameters
from tallyfolio.sources.answers import get_latest_valid_responses

# Maps each attribute to its label on the page.
PAGE_LABELS = {
    "asset_type": "Объект инвестирования",
    "geography": "География инвестирования",
    "currency": "Валюта фонда",
}


def parse_page_attributes(instrument_pages: DataFrame) -> DataFrame:
    """Parse asset type, geography and currency from each ISIN's latest page only. Missing attributes are null."""
    pages = get_latest_valid_responses(instrument_pages, ["isin"], col("html"))
    parsed = pages.select(
        "isin",
        extract_page_parameters(col("content"), list(PAGE_LABELS.values())).alias(
            "values"
        ),
    )
    return parsed.select(
        "isin",
        *[get("values", index).alias(name) for index, name in enumerate(PAGE_LABELS)],
    )
