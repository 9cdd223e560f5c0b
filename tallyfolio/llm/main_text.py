"""Extract the main content of web pages by scoring their DOM trees.

Elements that the markup identifies as boilerplate are excluded. Each remaining paragraph is scored on length and comma
count, and its score propagates to its ancestors, which are penalized by link density. The top-scoring container is kept
along with any siblings that continue the article. Pages are processed within their input partitions, with no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.llm.page_furniture import (
    MIN_PROSE_CHARS,
    is_landmark,
    is_marked_as_article,
    iter_boilerplate_candidates,
)
from tallyfolio.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    around,
    visit_new_ancestors,
)
from tallyfolio.llm.text_arrays import map_texts

# Fraction of a paragraph's score propagated to its parent, grandparent and higher ancestors.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
ARTICLE_FACTOR, ARTICLE_POINTS = 1.5, 5

# At least THREAD_POSTS same-tag siblings that each start with a short line (e.g. a username) form a comment thread.
# Its posts propagate only THREAD_SHARE of their score.
THREAD_POSTS, THREAD_SHARE = 3, 0.05

# A sibling of the best container is kept if it reaches both this fraction of the best score and this minimum score.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10

# Containers above this link density are treated as navigation menus.
MENU_LINK_DENSITY = 0.5

# Containers that are always part of a larger article, regardless of how much text they hold.
_PART_TAGS = frozenset("blockquote dd details dl figure li ol tbody tr ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted article ``text``.

    The text has one line per block (heading, paragraph, list item, etc.) in document order. Character references are
    decoded, and whitespace within a block, including non-breaking spaces, is collapsed to single spaces. Menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and user comments are removed.

    Null or empty pages and pages without an article yield an empty string. Long, deeply nested and truncated pages are
    parsed in full. Score ties go to the first container. Rows are processed independently, so null IDs and duplicates
    need no special handling. Empty input gives empty output. Other columns pass through, except an existing ``text``.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    df = pages.drop("text").select(
        struct("*").withField("html", lit("")).alias("row"), html.alias("html")
    )
    df = with_expensive_columns(
        df, {"text": map_texts(_extract_article_batch, "string", col("html"))}
    )
    return df.select("row.*", "text").drop("html")


def extract_article_text(html: str) -> str:
    """Extract the article text from one page.

    If none is found, retry with looser filtering, since the article may be in a wrapper named like boilerplate.
    """
    page = Page(html)
    for boilerplate, is_acceptable in zip(
        iter_boilerplate_candidates(page), (_has_enough_content, bool, bool)
    ):
        if is_acceptable(
            article := _ScoredTree(
                page, _extract_paragraphs(page, boilerplate)
            ).article()
        ):
            return "\n".join(paragraph.text for paragraph in article)
    return ""


def _extract_article_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            extract_article_text(page.decode(errors="replace"))
            for page in pages.cast(pa.large_binary()).to_pylist()
        ]
    )


class _Paragraph(NamedTuple):
    """A line of ``text`` with its enclosing ``block`` and its number of link characters (``linked``)."""

    block: Element
    text: str
    linked: int

    @property
    def points(self) -> float:
        """Content score: 1, plus 1 per comma, plus 1 per 100 characters (up to 3), scaled down for short fragments."""
        comma_count = (
            self.text.count(",") + self.text.count("，") + self.text.count("،")
        )
        return (1 + comma_count + min(len(self.text) / 100, 3)) * min(
            len(self.text) / FULL_PARAGRAPH_CHARS, 1
        )


class _ScoredTree:
    """A page's DOM tree with per-element ``scores`` computed from its ``paragraphs``."""

    def __init__(self, page: Page, paragraphs: list[_Paragraph]) -> None:
        self.page, self.paragraphs = page, paragraphs
        self.lines = page.totals((paragraph.block, 1) for paragraph in paragraphs)
        self.chars = page.totals(
            (paragraph.block, len(paragraph.text)) for paragraph in paragraphs
        )
        self.linked = page.totals(
            (paragraph.block, paragraph.linked) for paragraph in paragraphs
        )
        self.scores, posts = defaultdict(float), self._posts()
        for paragraph in paragraphs:
            ancestor = paragraph.block
            score = paragraph.points
            if self.is_paragraph(ancestor):
                ancestor = ancestor.parent
            for weight in ANCESTOR_SCORE_WEIGHTS[: ancestor.depth + 1]:
                self.scores[ancestor] += weight * score
                score *= THREAD_SHARE if ancestor in posts else 1
                ancestor = ancestor.parent
        h1_parents = {
            paragraph.block.parent
            for paragraph in paragraphs
            if paragraph.block.tag == "h1"
        }
        for element, score in self.scores.items():
            if is_marked_as_article(element) or (
                element in h1_parents and element.parent and self.lines[element] > 1
            ):
                score = ARTICLE_FACTOR * score + ARTICLE_POINTS
            self.scores[element] = score * (1 - self.link_density(element))

    def link_density(self, element: Element) -> float:
        """Return the fraction of an element's text that is inside links."""
        return self.linked[element] / max(self.chars[element], 1)

    def is_paragraph(self, element: Element) -> bool:
        """Return whether an element has a paragraph tag or is a single-line block not marked as an article."""
        is_one_line = self.lines[element] == 1 and element.depth > 0
        return element.tag in PARAGRAPH_TAGS or (
            is_one_line and not is_marked_as_article(element)
        )

    def article(self) -> list[_Paragraph]:
        """Return the paragraphs of the top-scoring container and the siblings that continue it, excluding menus."""
        best = max(self.page.elements, key=self.scores.__getitem__)
        if self.scores[best] <= 0:
            return []
        container = self._widened(best)
        siblings = [
            element
            for element in self.page.elements
            if element.parent is container.parent
        ]
        min_score = max(SIBLING_SHARE * self.scores[best], SIBLING_POINTS)
        h1_ancestors = around(
            paragraph.block
            for paragraph in self.paragraphs
            if paragraph.block.tag == "h1"
        )
        roots = {
            container,
            *filter(
                self._is_headline,
                h1_ancestors.intersection(siblings[: siblings.index(container)]),
            ),
        }
        if container not in h1_ancestors:
            roots.update(filter(is_landmark, h1_ancestors.intersection(siblings)))
        roots.update(
            element
            for element in siblings
            if self._continues(container, element, min_score)
        )
        included = self.page.within(roots)
        included -= self.page.within(
            set(filter(self._is_menu, included - around([best])))
        )
        return [
            paragraph for paragraph in self.paragraphs if paragraph.block in included
        ]

    def _posts(self) -> set[Element]:
        """Detect comment thread posts that can only be distinguished from an article by their structure."""
        candidates, visited = [], {self.page.body}
        for paragraph in self.paragraphs:
            ancestors = visit_new_ancestors(paragraph.block, visited)
            if (
                len(paragraph.text) < FULL_PARAGRAPH_CHARS
                and paragraph.block.tag not in HEADING_TAGS
            ):
                candidates += [
                    post
                    for post in ancestors
                    if post.tag in ("div", "li", "article") and self.lines[post] > 1
                ]
        sibling_counts = Counter((post.parent, post.tag) for post in candidates)
        return {
            post
            for post in candidates
            if sibling_counts[post.parent, post.tag] >= THREAD_POSTS
        }

    def _widened(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing article, climbing out of lists, quotes and wrappers that add no text."""
        article = best
        while article.parent and article.tag != "article":
            article = article.parent
        container = article if article.parent else best
        while container.parent and (
            self.chars[container.parent] == self.chars[container]
            or container.tag in _PART_TAGS
        ):
            if is_landmark(container) or (
                container.tag == "li" and is_marked_as_article(container)
            ):
                break
            container = container.parent
        return container

    def _continues(
        self, container: Element, sibling: Element, min_score: float
    ) -> bool:
        if self.scores[sibling] >= min_score:
            return True
        if is_landmark(container) or self.link_density(sibling) > MENU_LINK_DENSITY / 2:
            return False
        css_class = container.attributes.get("class")
        if (
            sibling.tag == container.tag
            and sibling.attributes.get("class") == css_class
        ):
            return bool(css_class) or container.tag == "section"
        return sibling.tag in HEADING_TAGS or (
            sibling.tag in PARAGRAPH_TAGS and self.chars[sibling] >= MIN_PROSE_CHARS
        )

    def _is_headline(self, element: Element) -> bool:
        return element.tag == "h1" or (
            self.lines[element] == 1 and is_marked_as_article(element)
        )

    def _is_menu(self, element: Element) -> bool:
        is_container = (
            element.block is element
            and element.tag not in PARAGRAPH_TAGS
            and element.tag not in ("td", "th")
        )
        return (
            is_container
            and self.link_density(element) > MENU_LINK_DENSITY
            and self.scores[element] < SIBLING_POINTS
        )


def _extract_paragraphs(page: Page, excluded: set[Element]) -> list[_Paragraph]:
    paragraphs = []
    for _, line in groupby(
        (piece for piece in page.pieces if piece.element not in excluded),
        lambda piece: piece.line,
    ):
        pieces = list(line)
        if text := " ".join("".join(piece.text for piece in pieces).split()):
            link_text = " ".join(
                word
                for piece in pieces
                if piece.element.linked
                for word in piece.text.split()
            )
            paragraphs.append(
                _Paragraph(
                    pieces[0].element.block, text, min(len(link_text), len(text))
                )
            )
    return paragraphs


def _has_enough_content(article: list[_Paragraph]) -> bool:
    """Return whether the paragraphs are more than a stray line, such as a credit, missed by boilerplate removal."""
    if sum(len(paragraph.text) for paragraph in article) >= MIN_PROSE_CHARS:
        return True
    return any(
        ancestor.tag == "h1" or is_marked_as_article(ancestor)
        for ancestor in around(line.block for line in article)
    )
