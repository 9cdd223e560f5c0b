"""String helpers for normalizing enum names and building URLs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    regexp_replace,
    try_element_at,
)

from tallyfolio.functions.columns import ColumnOrName
from tallyfolio.settings import BROKER_ENUMS


def snake_case(name: ColumnOrName, usual: Sequence[str] = ()) -> Column:
    """Normalize an enum name to snake case: ``BuyCard``, ``BUY_CARD`` and ``buy_card`` all become ``buy_card``.

    ``usual`` lists the common results. Those three variants of each are resolved with a map lookup, so almost all
    rows skip the much slower regex replacement and case conversion.
    """
    fallback = lower(regexp_replace(name, "([a-z])([A-Z])", "$1_$2"))
    canonical_names = {
        variant: canonical
        for canonical in usual
        for variant in (
            canonical.title().replace("_", ""),
            canonical.upper(),
            canonical,
        )
    }
    # Spark constant-folds this into a map literal.
    lookup_map = from_json(lit(json.dumps(canonical_names)), "map<string, string>")
    return coalesce(try_element_at(lookup_map, name), fallback)


def normalize_broker_enum(name: str) -> Column:
    """Normalize the named broker enum column to ``snake_case``."""
    return snake_case(name, BROKER_ENUMS[name])


def build_site_url(link: ColumnOrName, base_url: str) -> Column:
    """Join ``link`` to ``base_url``, trimming the link's leading and trailing slashes. A null link returns null."""
    return concat(lit(base_url.rstrip("/") + "/"), btrim(link, lit("/")))
