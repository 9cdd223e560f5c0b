"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyfolio.functions.columns import evaluate_once
from tallyfolio.llm.documents import WHITE_SPACE, lower_ascii

# Captures the host, path and query after the first "://".
_URL_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"

# Tracking query parameters, which don't affect page content.
_TRACKING_PARAM = "(?i)^(?:utm_[a-z]+|gclid|fbclid)="

# Comments and scripts are matched but not captured, so tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``. Empty if absent."""
    return evaluate_once(_extract_url_part(url, 1), lower_ascii)


def path(url: Column) -> Column:
    """Return the path, from the end of the host to a ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, fragment and tracking parameters. Null if it has no host."""
    parameters = split(substr(_extract_url_part(url, 3), lit(2)), "&")
    query = array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
        ),
        "&",
    )
    location = concat(host(url), coalesce(nullif(path(url), lit("")), lit("/")))
    return when(
        _extract_url_part(url, 1) != "",
        concat_ws("?", location, nullif(query, lit(""))),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    link_path = regexp_extract(link, "^[^?#]*", 0)
    base_dir = concat(regexp_replace(path(base), r"/[^/]*\z", ""), lit("/"))
    base_dir = when(link.startswith("/"), "").otherwise(base_dir)
    origin, suffix = regexp_extract(base, "^[^/]*//[^/?#]*", 0), substr(
        link, length(link_path) + 1
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(regexp_extract(base, "^[^/]*", 0), link))
        .when(link.startswith("?"), concat(origin, path(base), link))
        .when(link_path == "", base)
        .otherwise(
            concat(origin, _remove_dot_segments(concat(base_dir, link_path)), suffix)
        )
    )


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects. Null for null HTML."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        raw_url = when(is_canonical, _extract_attribute(tag, "href"))
        raw_url = raw_url.when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return replace(btrim(raw_url, lit(WHITE_SPACE)), lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(_HEAD_TAGS), 1), extract_target),
        lambda url: url != "",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    return regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|\S*)""", 1
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
