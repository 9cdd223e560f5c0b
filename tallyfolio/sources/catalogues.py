"""Resolve each ISIN's security type from search results in the quote site's four catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from tallyfolio.functions.columns import evaluate_once
from tallyfolio.functions.json_text import parse_json
from tallyfolio.functions.text import build_site_url
from tallyfolio.settings import QUOTE_SITE
from tallyfolio.sources.answers import get_latest_valid_responses
from tallyfolio.sources.tables import repartition_documents

# Catalogues in priority order, each mapping attribute names to the source fields of a search hit.
CATALOGUES = {
    "etf": {
        "site_id": "id",
        "site_id_numeric": "id.numeric",
        "fund_id": "fund_id",
        "fund_id_numeric": "fund_id.numeric",
        "name": "name",
        "link": "class_link",
        "venues": "trading_grounds",
    },
    "stock": {
        "site_id": "id",
        "site_id_numeric": "id.numeric",
        "name": "name",
        "link": "url",
        "venues": "trading_grounds",
    },
    "bond": {"site_id": "id", "name": "document", "link": "if_bond_link"},
    "fund": {
        "site_id": "fc_id",
        "site_id_numeric": "fc_id.numeric",
        "fund_id": "fund_id",
        "fund_id_numeric": "fund_id.numeric",
        "name": "fund_name",
        "link": "funds_url",
    },
}

# Lowercase names of the exchanges accepted as price sources: Moscow and St Petersburg.
ELIGIBLE_EXCHANGES = ("московская биржа", "санкт-петербургская биржа")

_ATTRIBUTES = (
    "site_id",
    "site_id_numeric",
    "fund_id",
    "fund_id_numeric",
    "name",
    "link",
    "venues",
)
_SEARCH_SCHEMA = """struct<currentResults: array<struct<
    id: string, `id.numeric`: string, fc_id: string, `fc_id.numeric`: string,
    fund_id: string, `fund_id.numeric`: string, name: string, document: string, fund_name: string,
    url: string, class_link: string, if_bond_link: string, funds_url: string,
    trading_grounds: array<struct<name: string, id: string, `id.numeric`: string>>>>>"""


def parse_search_result() -> Column:
    """Parse the ``total`` and first ``hit`` from the response body, or return null if the response is invalid."""
    # The total is valid only as an unquoted integer, which is all that bigint accepts.
    total = from_json("body", "total bigint")["total"]

    def summarize_response(response: Column) -> Column:
        is_valid = response["total"].isNotNull() & response["hits"].isNotNull()
        return when(
            is_valid,
            struct(
                response["total"].alias("total"), get(response["hits"], 0).alias("hit")
            ),
        )

    hits = parse_json("body", _SEARCH_SCHEMA)["currentResults"]
    return evaluate_once(
        struct(total.alias("total"), hits.alias("hits")), summarize_response
    )


def catalogue_priority(kind: Column) -> Column:
    """Return the catalogue's 1-based position in the lookup order."""
    return array_position(lit(list(CATALOGUES)), kind)


def get_exact_matches(searches: DataFrame) -> DataFrame:
    """Return the ``hit`` for each ISIN and catalogue whose latest valid response reports exactly one result."""
    searches = repartition_documents(
        searches.filter(col("kind").isin(*CATALOGUES)), "fetch_id"
    )
    responses = get_latest_valid_responses(
        searches, ["isin", "kind"], parse_search_result()
    )
    responses = responses.select("isin", "kind", "fetched_at", "content.*")
    return responses.filter((col("total") == 1) & col("hit").isNotNull()).drop("total")


def extract_search_hits(searches: DataFrame, site: str = QUOTE_SITE) -> DataFrame:
    """Normalize exact matches from all catalogues to a common schema, keeping eligible ``venues`` in source order."""
    hits = get_exact_matches(searches).select(
        "isin", "kind", *[_extract_attribute(name).alias(name) for name in _ATTRIBUTES]
    )
    eligible_venues = F.filter(
        "venues", lambda venue: lower(venue["name"]).isin(*ELIGIBLE_EXCHANGES)
    )
    return hits.withColumns(
        {
            "url": build_site_url("link", site),
            "venues": transform(eligible_venues, _normalize_venue),
        }
    )


def get_catalogue_entries(hits: DataFrame, kind: str) -> DataFrame:
    """Select one catalogue's hits and attributes, reducing any venues to a count and the first venue's fields."""
    fields = CATALOGUES[kind]
    columns = [
        "isin",
        *[name for name in fields if name not in ("link", "venues")],
        "url",
    ]
    if "venues" in fields:
        first_venue = get("venues", 0)
        columns.append(coalesce(array_size("venues"), lit(0)).alias("venues"))
        columns += [
            first_venue[name].alias(name)
            for name in ("exchange_name", "venue_id", "venue_id_numeric")
        ]
    return hits.filter(col("kind") == kind).select(*columns)


def explode_eligible_venues(hits: DataFrame) -> DataFrame:
    """Return one row per eligible venue of each stock and ETF. Stock quotes come from the venue at position 1."""
    venues = hits.select("isin", "kind", posexplode("venues").alias("place", "venue"))
    return venues.select(
        "isin", "kind", (col("place") + 1).alias("position"), "venue.*"
    )


def resolve_instruments(hits: DataFrame) -> DataFrame:
    """Return each ISIN's highest-priority hit and the number of catalogues that match it."""
    resolved = hits.groupBy("isin").agg(
        min_by(
            struct("kind", "site_id", "name", "url", "venues"),
            catalogue_priority(col("kind")),
        ).alias("hit"),
        count("*").cast("int").alias("matches"),
    )
    return resolved.select("isin", "hit.*", "matches")


def _extract_attribute(name: str) -> Column:
    fields = {
        kind: attributes[name]
        for kind, attributes in CATALOGUES.items()
        if name in attributes
    }
    return coalesce(
        *[
            when(col("kind") == kind, col("hit")[field])
            for kind, field in fields.items()
        ]
    )


def _normalize_venue(venue: Column) -> Column:
    return struct(
        venue["name"].alias("exchange_name"),
        venue["id"].alias("venue_id"),
        venue["id.numeric"].alias("venue_id_numeric"),
    )
