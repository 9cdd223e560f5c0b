"""Tests for article text extraction. All pages, ads and reader comments are synthetic."""

from __future__ import annotations

import html
import re
import time
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfolio.llm.main_text import extract_main_text, extract_article_text
from tallyfolio.llm.queries import main_texts
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    PAGES_SCHEMA,
    folder,
    collect_and_check_passthrough,
    generate_text,
    read_sample_rows,
    table,
    to_tuples,
)

LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article>{article}</article>"
    "<section id=comments>{comments}</section></main><aside><p>{notice}</aside><footer>{notice}</footer>",
    '<div class="cookieBanner">{notice}</div><div class="page has-sidebar"><div class="sidebar">{comments}</div>'
    '<div class="post-body tag-social">{article}<div class="share-bar">Share, like, mail</div></div></div>',
    "<div><div>{menu}</div><div><div>{article}{menu}</div><div><h3>12 comments</h3>{comments}</div></div>"
    "<div>{notice}</div></div>",
    "<table><tr><td>{menu}<td>{article}<td>{notice}</table>",
    "<form action=/><nav>{menu}</nav><div>{article}<form><p>{notice}<input><button>Send</button></form></div></form>",
    "<header>{menu}<main>{article}<div role=complementary>{comments}</div><p hidden>{notice}</p></main>",
    "<div>{menu}</div><div><div>{article}</div><div>{comments}</div></div><div><p>{notice}</div>",
]


def generate_sentence(seed: int, length: int = 30) -> str:
    return generate_text(seed, length).replace(".\n", ", ")


def add_random_markup(rng: Random, text: str) -> str:
    templates = [
        "{}",
        "{}",
        "{}",
        "{}",
        "{}",
        "{}\n\t",
        "<em>{}</em>",
        "<b>{}",
        "{}<!-- <p> -->",
        "<a href='>'>{}</a>",
    ]
    return " ".join(
        rng.choice(templates).format(html.escape(word).replace("é", "&eacute;"))
        for word in text.split()
    )


def reference_article_text(page: str | None) -> str:
    """Extract the expected text, assuming one article element of headings and paragraphs, as in the sample pages."""
    match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = [
        re.sub("<[^>]*>", " ", block)
        for block in re.split("</?(?:p|h1)>", match[1] if match else "")
    ]
    return "\n".join(
        filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
    )


def test_sample_pages_match_reference(spark, sample_dir):
    result_df = main_texts(spark, sample_dir)
    expected = [
        (page_id, url, reference_article_text(page))
        for page_id, url, page in read_sample_rows(sample_dir, "pages", PAGES_SCHEMA)
    ]
    assert Counter(to_tuples(result_df)) == Counter(
        (*row, len(row[2])) for row in expected
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "layout", LAYOUTS, ids="landmarks classes bare table form unclosed thread".split()
)
def test_article_round_trips_through_each_layout(layout):
    for seed in range(40):
        rng = Random(seed)
        lines = [
            generate_sentence(seed, 6),
            *[
                generate_sentence(seed + n, rng.randint(25, 60)) + " <&>"
                for n in range(3 + seed % 5)
            ],
        ]
        paragraphs = "".join(
            f"<p>{add_random_markup(rng, line)}{rng.choice(['', '</p>'])}"
            for line in lines[1:]
        )
        parts = dict(
            article=f"<h1>{lines[0]}</h1>{paragraphs}<script>w('</div><p>')</script>",
            menu="<ul>"
            + "".join(
                f"<li><a href=/{n}>{generate_sentence(n, 9)}</a>" for n in range(12)
            )
            + "</ul>",
            comments="".join(
                f"<div><b>Ann</b><p>{generate_sentence(n, 70)}</p></div>"
                for n in range(12)
            ),
            notice=generate_sentence(99, 14),
        )
        assert extract_article_text(
            f"<title>a <p> b</title><body class=nav-open>{layout.format(**parts)}"
        ) == "\n".join(lines)


LONG, OTHER, THIRD = (generate_sentence(seed, 80) for seed in (1, 2, 3))


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("Only  text &amp; a < sign", ["Only text & a < sign"]),
        (
            "<P>a<BR>b<br> <br/>c</P><p>&nbsp;</p><p>d<i>e</i>&#x1F600;&#0;&amp;lt;",
            ["a b", "c", "de😀�&lt;"],
        ),
        (
            "<article>a<div>b</div>c<hr>d<ul><li>e<ol><li>f</ol><li>g</ul></b></div>h<p cut='off",
            [*"abcdefgh"],
        ),
        (
            "<article><table><tr><td>a<td></article>b</table><pre>c\n <span class=comment>d</span>",
            ["a", "b", "c d"],
        ),
        (
            "<article><header><h1>a</h1>By Ann</header><p>b<span class=ad>x</span><footer>x</footer>",
            ["a", "b"],
        ),
        (
            "<article><h2 id=social-life>a</h2><p><a href=/>b</a><p style='display: none'>x<svg/><p>c",
            ["a", "b", "c"],
        ),
        (
            f"<div class=ad>{LONG}</div><article><h1>a</h1></article><footer>{OTHER}</footer>",
            ["a"],
        ),
        (
            f"<div><p><a href=/>{LONG}</a><p><a href=/>{THIRD}</a></div><div><p>{OTHER}<p>a</div>",
            [OTHER, "a"],
        ),
        (
            f"<div><p>{'a ' * 40}<p>b</div><div><p>{'c, ' * 8}d<p>e</div>",
            ["c, " * 8 + "d", "e"],
        ),
        (
            f"<div><p>{LONG}<p>{THIRD}</div><div>x</div><div><p>{OTHER}<p>a",
            [LONG, THIRD, OTHER, "a"],
        ),
        (
            f"<div class=part><div><p>{LONG}<p>{OTHER}</div></div><div>x</div><div class=part><p>a",
            [LONG, OTHER, "a"],
        ),
        (
            f"<h1>a</h1><p>{THIRD}<div class=text><p>{LONG}<p>{OTHER}</div><p>x",
            ["a", THIRD, LONG, OTHER],
        ),
        (
            f"<div>x</div><div><p>a<ul><li>{LONG}<li>{OTHER}</ul><p>b</div>",
            ["a", LONG, OTHER, "b"],
        ),
        (
            f"<article><p>a<section><p>{LONG}<p>{OTHER}</section><div>b</div></article>x",
            ["a", LONG, OTHER, "b"],
        ),
        (
            f"<div class=widget><h3>a</h3><div class=post><p>{LONG}</div></div><div class=widget>x</div>",
            ["a", LONG],
        ),
        (
            "".join(f"<div class=x><b>a</b><p>{LONG}</div>" for _ in "123"),
            ["a", LONG] * 3,
        ),
        ("<article><p>a</article><article><p>b</article>", ["a"]),
        ("<nav>a</nav><ul><li><a href=/>b</a></ul><form><p>c</form><!-- d", []),
        ("<header><h1>Site</h1><p>Its motto</header><style>p{}", []),
    ],
)
def test_handwritten_pages_yield_expected_lines(page, lines):
    assert extract_article_text(page).splitlines() == lines


STORY = f"<p>{LONG}<p>{OTHER}"
TOLD = ["a", LONG, OTHER]
CREDIT = "<div><p>Made by hand</div>"


@pytest.mark.parametrize(
    "part",
    ["<blockquote>{}</blockquote><p>b", "<ol><li>{}<li>b</ol>", "<dl><dd>{}<dd>b</dl>"],
)
def test_keeps_short_lines_around_long_blockquote_or_list_item(part):
    assert extract_article_text(
        f"<div><p>a{part.format(STORY)}<p>c</div>{CREDIT}"
    ).splitlines() == [*TOLD, "b", "c"]


def test_extracts_post_without_sibling_list_items():
    assert (
        extract_article_text(
            f"<ul><li class=post><h2>a</h2>{STORY}<li>Older posts</ul>{CREDIT}"
        ).splitlines()
        == TOLD
    )


def test_keeps_only_heading_from_section_header():
    page = f"<article><h1>a</h1>{STORY}<section><header><h2>b</h2>By Ann</header><p>c</section></article>"
    assert extract_article_text(page).splitlines() == [*TOLD, "b", "c"]


@pytest.mark.parametrize(
    ("first", "second", "is_kept"),
    [
        ("id=a", "id=related-work", True),
        ("", "id=related-work", False),
        ("id=a", "id=related-work class=ad", False),
    ],
)
def test_section_id_derived_from_heading_does_not_mark_boilerplate(
    first, second, is_kept
):
    page = f"<article><section {first}><h2>a</h2>{STORY}</section><section {second}><h2>2. Related work</h2><p>b"
    assert (
        extract_article_text(page).splitlines()
        == TOLD + ["2. Related work", "b"] * is_kept
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h2>a</h2><div class='entry-content comments-open'>{STORY}</div></div>{CREDIT}",
        f"<div class=content-sidebar-wrap><div><h2>a</h2>{STORY}</div><div class=sidebar>{THIRD}</div></div>{CREDIT}",
        f"<div class='layout leftnav'><article><h2>a</h2>{STORY}</article><aside>{THIRD}</aside></div>{CREDIT}",
        f"<form><div><h2>a</h2>{STORY}</div><div class=footer>x</div></form>",
    ],
)
def test_finds_article_in_wrapper_with_boilerplate_markers(page):
    assert extract_article_text(page).splitlines() == TOLD


@pytest.mark.parametrize(
    "furniture",
    [
        f"<div id=comments><article>{STORY}</article></div>",
        f"<div id=comments><div class=text>{STORY}</div></div>",
        f"<div class=sidebar-wrap><div class=sidebar>{STORY}</div></div>",
        f"<nav><a href=/>x</a></nav><form>{STORY}</form>",
        f"<div class=footer-content>{STORY}</div>",
    ],
)
def test_ignores_long_boilerplate_when_article_is_short_or_missing(furniture):
    assert extract_article_text(f"<div><p>Back soon</div>{furniture}") == "Back soon"
    assert extract_article_text(furniture) == ""


@pytest.mark.parametrize(
    "furniture",
    [
        f"<section><article><p>Ann<p>{THIRD}</article><article><p>Bo<p>{THIRD}</article></section>",
        f"<h3>Comments</h3><p>{THIRD}<h4>Ann</h4><p>{THIRD}<h3>Leave a reply</h3><p>x",
        f"<div><h3>3 thoughts on “<span>a</span>”</h3><p>{THIRD}</div>",
        f"<div><h3><b>3</b>\n comments</h3><p>{THIRD}</div>",
        f"<div itemprop=comment><p>{THIRD}</div>",
        "<div><span>Advertisement</span></div>",
        "<span class=sr-only>x</span>",
        "<div role='Dialog alertdialog'>x</div>",
        "<script src=//example.org/>x</script>",
        "<div id=sharebar>x</div><div class=cookiebanner>x</div><div id=leftnav>x</div><div class=adslot>x</div>",
        "<aside><h1>x</h1></aside><header hidden><h1>x</h1></header>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        extract_article_text(
            f"<article><h1>a</h1>{STORY}{furniture}</article>"
        ).splitlines()
        == TOLD
    )


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        ("<h2>Comments</h2><p>b<h2>Loops</h2><p>c", ["Comments", "b", "Loops", "c"]),
        ("<h2>5 thoughts on gardening</h2><p>b", ["5 thoughts on gardening", "b"]),
        ("<article><h2>Update</h2><p>b</article>", ["Update", "b"]),
        ("<h2>Advertisement</h2><ul><li>Werbung</ul>", ["Advertisement", "Werbung"]),
        (
            "<table><thead><tr class=header><th>b</thead><tr class=odd><td>c</table>",
            ["b", "c"],
        ),
        ("<div class='address footnote sidenote commentary'>b</div>", ["b"]),
        ("<script src='x'/><p>b", ["b"]),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, lines):
    assert (
        extract_article_text(f"<article><h1>a</h1>{STORY}{part}</article>").splitlines()
        == TOLD + lines
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><div class=header-inner><h4>x</h4><h1>a</h1></div><p>x</header>{STORY}</article>",
        f"<header><h1>x</h1></header><article><header><h2>a</h2><nav><h1>x</h1></nav></header>{STORY}</article>",
        f"<div class=post><div class=post-header><h1>a</h1>x</div><div class=post-body>{STORY}</div></div>",
        f"<div id=main><div id=main-header><h1>x</h1></div><div id=content><h2>a</h2>{STORY}</div></div>",
        f"<article><h1>a</h1></article><div>{STORY}</div>",
    ],
)
def test_keeps_headline_and_drops_site_name(page):
    assert extract_article_text(page).splitlines() == TOLD


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;a,",
                *"<p>|</p>|<a href>|</div>|<div>|<td>|<h1>|<nav>|<!--".split("|"),
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_preserves_text_order_for_random_tag_sequences():
    tags = "article|main|form|header|aside|h1|h2|p|thead|tr|div|div class=sidebar|div id=post-header|b class=comment"
    fragments = [
        template
        for tag in tags.split("|")
        for template in (f"<{tag}>", f"</{tag.split()[0]}>", " {} ")
    ]
    fragments += ["<h3>Comments</h3>", "<div>Anzeige</div>", f" {LONG} "]
    for seed in range(3000):
        page = "".join(
            fragment.format(i)
            for i, fragment in enumerate(Random(seed).choices(fragments, k=seed % 50))
        )
        positions = [
            int(word) for word in extract_article_text(page).split() if word.isdigit()
        ]
        assert positions == sorted(set(positions))


def test_fully_parses_large_and_adversarial_pages_in_linear_time():
    start_time = time.process_time()
    assert extract_article_text("<article>" + "<p>a, b" * 50_000) == "\n".join(
        ["a, b"] * 50_000
    )
    assert extract_article_text("<div><b>" * 50_000 + "a" + "</i></li>" * 50_000) == "a"
    assert extract_article_text("a &#" + "9" * 50_000 + ";") == "a �"
    assert (
        extract_article_text("<p>a" + "<h2>Comments</h2><article>b</article>" * 20_000)
        == "a"
    )
    assert extract_article_text("<article>" * 50_000 + "a") == "a"
    for unclosed_tag in ("<a ", "<!--", "<a b='", "<script ", "</", "<a " + " " * 9):
        assert extract_article_text("a" + unclosed_tag * 100_000) == "a"
    assert time.process_time() - start_time < 60


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_nulls_duplicates_and_extra_columns(
    spark, tmp_path, tiny_batches, copies
):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
    ] * copies
    expected = [(1, None, ""), (None, "u", ""), (2, "u", "😀"), (2, "u", "😀")] * copies
    pages = table(spark, rows, PAGES_SCHEMA).selectExpr("*", "1 AS text")
    assert (
        collect_and_check_passthrough(
            extract_main_text(pages), "page_id", "url", "text"
        )
        == expected
    )
    assert to_tuples(
        main_texts(spark, folder(tmp_path, rows, "pages", PAGES_SCHEMA))
    ) == [(*row, len(row[2])) for row in expected]
