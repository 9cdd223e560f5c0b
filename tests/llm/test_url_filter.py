"""Tests for URL rules and block propagation across aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from tallyfolio.llm import queries, recipe, urls
from tallyfolio.llm.url_filter import RULE_SCHEMA, classify_pages, filter_allowed_pages
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    PAGES_SCHEMA,
    folder,
    lower_ascii,
    collect_and_check_passthrough,
    read_sample_rows,
    table,
    to_tuples,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/de/",
    "://",
    "http://a.net",
    "http://NET/",
    "http://a.ÉXAMPLE.net/en/",
    "http://A.Example.NET/en/x?y=/de/#z",
    "http://example.net/EN/",
    "http://badexample.com/de/",
    "http://example.com:80/de/",
    "http://example.com?next=http://a.net/",
    "x http://a.org/fr/\nmore#/",
    "http://" + "a." * 20_000 + "example.com/de/",
]


def make_canonical_page(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(suffix + prefix), suffix + prefix, action)
        for action, suffix, prefix in recipe.URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(recipe.URL_RULES, RULE_SCHEMA)


@pytest.mark.parametrize("pages", ["sample", "odd", "empty"])
def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path, pages):
    edge_case_rows = [
        (i % 9 or None, url, [None, "", "<link " * 50_000][i % 3])
        for i, url in enumerate(EDGE_CASE_URLS)
    ]
    rows = {
        "sample": read_sample_rows(sample_dir, "pages", PAGES_SCHEMA),
        "odd": edge_case_rows * 2,
        "empty": [],
    }[pages]
    verdicts_df = queries.url_verdicts(
        spark, folder(tmp_path, rows, "pages", PAGES_SCHEMA)
    )
    assert Counter(to_tuples(verdicts_df)) == Counter(
        (page_id, *reference_verdict(url), None) for page_id, url, _ in rows
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_blocks_propagate_through_alias_chains_cycles_and_hubs(spark, rules):
    chain = [
        (
            hop,
            f"http://hop{hop}.com/",
            make_canonical_page(f"https://HOP{hop + 1}.com#top"),
        )
        for hop in range(40)
    ]
    hub = [
        (100 + spoke, f"http://s.com/{spoke}", make_canonical_page("/hub?utm_source=x"))
        for spoke in range(100)
    ]
    cycle = [
        (300, "http://a.com/", make_canonical_page("http://b.com/")),
        (301, "http://b.com/", make_canonical_page("http://a.com/")),
    ]
    isolated = [
        (302, "http://s.com/hub?page=2", None),
        (303, "http://s.com/self", make_canonical_page("self")),
    ]
    redirects = [
        ("http://hop40.com/", "http://uncrawled.net/"),
        ("http://spam.net/x", "//s.com/hub"),
    ]
    redirects_df = spark.createDataFrame(
        [*redirects, (None, "x"), ("x", None)], "url string, location string"
    )
    verdicts_df = classify_pages(
        table(spark, chain + hub + cycle + isolated, PAGES_SCHEMA), rules, redirects_df
    )
    assert {
        page_id: rest
        for page_id, *rest in to_tuples(
            verdicts_df, "page_id", "rule", "verdict", "blocked_alias"
        )
    } == {
        **{page_id: [None, "block", "http://uncrawled.net/"] for page_id, *_ in chain},
        **{page_id: [None, "block", "http://spam.net/x"] for page_id, *_ in hub},
        **{page_id: [None, "allow", None] for page_id, *_ in cycle + isolated},
    }


def test_explicit_allow_overrides_inherited_block(spark, rules):
    pages = [
        (1, "http://bad.net/", make_canonical_page("http://good.org/fr/")),
        (2, "http://good.org/fr/", None),
        (3, "http://mirror.com/", make_canonical_page("http://bad.net/")),
        (4, "http://other.com/", make_canonical_page("http://worse.net/")),
        (5, None, make_canonical_page("http://worse.net/")),
    ]
    assert sorted(
        collect_and_check_passthrough(
            filter_allowed_pages(table(spark, pages, PAGES_SCHEMA), rules), "page_id"
        )
    ) == [(2,), (3,), (5,)]


def test_invalid_rules_are_ignored_and_ties_resolve_to_allow(spark):
    rule_rows = [
        ("block", "A.com", None),
        ("allow", "a.com", ""),
        ("block", None, "/"),
        ("drop", "com", "/"),
        (None,) * 3,
    ]
    pages_df = table(spark, [(1, "http://a.com"), (2, "http://b.com/")], PAGES_SCHEMA)
    verdicts_df = classify_pages(
        pages_df, spark.createDataFrame(rule_rows, RULE_SCHEMA)
    )
    assert sorted(to_tuples(verdicts_df, "page_id", "rule", "verdict")) == [
        (1, "a.com", "allow"),
        (2, None, "allow"),
    ]


def test_aliases_are_extracted_from_tags_ignoring_comments_and_scripts(spark):
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=canonical>": ["/a?x=1&y=2"],
        '<link\nrel="me canonical" data-href="no" href=" it\'s "/>': ["it's"],
        "<meta content=\"0; URL='/b'\" http-equiv=Refresh><link rel=canonical href=c>": [
            "/b",
            "c",
        ],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="no"><link rel=canonical href="">': [],
        f"<!-- {make_canonical_page('no')} --><script>'{make_canonical_page('no')}'</script>": [],
    }
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(
            to_tuples(
                pages_df.withColumn("found", urls.extract_declared_aliases(col("html")))
            )
        )
        == cases
    )


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.com/b/c/d?q#f", "http://a.com", "http://a.com/b/"]
    links = [
        "g",
        "./g/",
        "/g?x#y",
        "//g.com/h",
        "?y",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
        "ftp://g.com/",
    ]
    pairs_df = spark.createDataFrame(
        [(base, link) for base in bases for link in links], "base string, link string"
    )
    for base, link, resolved in to_tuples(
        pairs_df.withColumn("found", urls.resolve_url(col("base"), col("link")))
    ):
        assert resolved == urljoin(base, link)


def test_verdicts_on_random_alias_graph_match_connected_components_reference(
    spark, rules
):
    rng = Random(8)
    sites = ["plain.com/"] * 8 + ["spam.net/", "example.com/de/", "good.org/fr/"]
    all_urls = [f"http://{rng.choice(sites)}{i}" for i in range(400)]
    canonical_urls = {
        url: rng.choice(all_urls) for url in rng.sample(all_urls[:300], 130)
    }
    redirects = [tuple(rng.sample(all_urls, 2)) for _ in range(60)]
    components = {url: {url} for url in all_urls}
    for src, dst in [*canonical_urls.items(), *redirects]:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    explicit_verdicts = {
        url: verdict
        for url in all_urls
        for *_, rule, verdict in [reference_verdict(url)]
        if rule
    }
    inherited_blocks = {
        url
        for url in all_urls
        if {
            explicit_verdicts[alias]
            for alias in components[url] & explicit_verdicts.keys()
        }
        == {"block"}
    }
    expected = {
        url: explicit_verdicts.get(url, "block" if url in inherited_blocks else "allow")
        for url in all_urls[:300]
    }

    pages_df = table(
        spark,
        [
            (
                0,
                url,
                (
                    make_canonical_page(canonical_urls[url])
                    if url in canonical_urls
                    else None
                ),
            )
            for url in expected
        ],
        PAGES_SCHEMA,
    )
    verdicts_df = classify_pages(
        pages_df, rules, spark.createDataFrame(redirects, "url string, location string")
    )
    assert (
        dict(to_tuples(verdicts_df, "url", "verdict")) == expected
        and len(inherited_blocks - explicit_verdicts.keys()) > 10
    )
