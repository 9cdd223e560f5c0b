"""Filter pages with URL allow and block rules, propagating blocks through redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tallyfolio.llm import urls
from tallyfolio.llm.documents import lower_ascii, join_decisions
from tallyfolio.operators.graphs import connected_components
from tallyfolio.operators.joins import lookup_join
from tallyfolio.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule`` and ``verdict`` of each page (``page_id``, ``url``, ``html``).

    A rule (``action``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of the URL's
    path. The longest matching rule applies, and allow rules win ties. Rules with no host or an unknown action are
    ignored; a null path matches every path.

    URLs connected by canonical links, meta refresh tags or ``redirects`` (``url``, ``location``), transitively and in
    either direction, form an equivalence class. They need not appear in ``pages``. A page with no matching rule is
    blocked if a rule blocks a URL in its class (reported in ``blocked_alias``) and no rule allows one: an explicit
    allow takes precedence over an inherited block. Otherwise it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no alias, and is allowed. Null or empty HTML
    declares no alias, and long HTML is not truncated. Duplicate pages and null ids each get their own row. Empty input
    returns no rows, and other input columns are ignored.
    """
    url = col("url")
    parsed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.cast("string").alias("url"),
        urls.extract_declared_aliases(col("html")).alias("aliases"),
    )
    parsed_pages = materialize(parsed_pages, "page-links")
    links = parsed_pages.select(url, explode("aliases").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    links = links.select(url, urls.resolve_url(url, col("location")).alias("location"))

    all_urls = (
        parsed_pages.select(url)
        .union(links.select(explode(array("url", "location"))))
        .dropna()
        .distinct()
    )
    edges = links.select(
        urls.normalize_url(url).alias("node"),
        urls.normalize_url(col("location")).alias("other"),
    )
    members = match_rules(all_urls, rules).withColumn("node", urls.normalize_url(url))
    members = members.filter(col("node").isNotNull()).join(
        connected_components(edges), "node", "left"
    )
    members = materialize(
        members.select(
            url, "rule", "action", coalesce("component", "node").alias("class")
        ),
        "urls",
    )

    action = col("action")
    classes = members.filter(action.isNotNull()).groupBy("class")
    classes = classes.agg(
        bool_or(action == ALLOW).alias("allowed"), F.min(url).alias("blocked_alias")
    )
    decisions = lookup_join(members, classes.filter(~col("allowed")), ["class"])
    decisions = decisions.select(
        url,
        "rule",
        action,
        when(action.isNull(), col("blocked_alias")).alias("blocked_alias"),
    )
    return lookup_join(parsed_pages.drop("aliases"), decisions, ["url"]).select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        coalesce(
            action, when(col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "blocked_alias",
        url,
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``pages`` that ``classify_pages`` allows, unmodified."""
    blocked = classify_pages(pages, rules, redirects).filter(col("verdict") == BLOCK)
    blocked = blocked.select(col("url").alias("key")).distinct()
    return join_decisions(pages, col("url").alias("key"), blocked, "left_anti").select(
        "row.*"
    )


def match_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its highest-priority matching ``rule`` and ``action``, or nulls if no rule matches.

    Rules are joined on host suffix, so the rule list can be arbitrarily large.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "action",
        lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    url = col("url")
    url_parts = distinct_urls.select(
        url, urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    suffixes = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    path_matches = col("path").startswith(col("prefix"))
    matches = lookup_join(
        url_parts.withColumn("suffix", explode(suffixes)),
        rules,
        ["suffix"],
        "left",
        path_matches,
    )
    rule = concat("suffix", "prefix")
    action = col("action")
    priority = struct(length(rule), action == ALLOW, rule.alias("rule"), action)
    best_matches = matches.groupBy(url).agg(
        F.max(when(action.isNotNull(), priority)).alias("best")
    )
    return best_matches.select(url, "best.rule", "best.action")
