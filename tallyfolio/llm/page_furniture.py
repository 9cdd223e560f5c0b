"""Detect boilerplate from a page's own markup: menus, notices, adverts, hidden elements and user comments."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

from tallyfolio.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    around,
    visit_new_ancestors,
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header label map menu nav object search select svg "
    "template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer foot footer gdpr header login masthead menu modal nav navigation newsletter notice pager "
    "pagination popup promo recommended related share sharing side sidebar signup skip social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Class/id keywords that indicate article content. Those in POST_WORDS are unambiguous.
POST_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = POST_WORDS | frozenset("body content main text".split())

# Shorter text may be just a label or a tagline.
MIN_PROSE_CHARS = 80

# Names such as has-sidebar or comments-open describe an element's features or topic rather than its role.
_MODIFIER_WORDS = frozenset(
    "has with without no tag category open closed enabled disabled".split()
)

# Matches boilerplate names written without separators, such as leftnav, sharebar or cookiebanner.
_COMPOUND_NAME = re.compile(
    "(?:top|bottom|left|right|main|site|page|sub)?({0})(?:{0}|area|bar|box|form|links|list|slot|wrap|wrapper)?".format(
        "|".join(sorted(BOILERPLATE_WORDS, reverse=True))
    )
)

# Comment section headings and advert labels in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|responses|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|(\d+|one) (comment|thought|response|reply|replie)s? (on|to) [\"“«].*|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset("advertisement anzeige werbung publicité publicidad".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_CLASSES = frozenset("sr-only visually-hidden screen-reader-text".split())
_HINT_ATTRIBUTES = frozenset("aria-hidden class hidden id itemprop role style".split())


def iter_boilerplate_candidates(page: Page) -> Iterator[set[Element]]:
    """Yield three candidate sets of boilerplate elements, from strictest to most lenient.

    Some elements marked as boilerplate are only wrappers: a form or unclosed header around the whole page, or a layout
    container named after its sidebar. A wrapper contains either the main landmark, or most of the page's prose plus an
    article signal. Each pass accepts more signals: first a headline, then an article element or a wrapper-like
    structure, then an article-like class or id.
    """
    prose_nodes = (
        node
        for node in page.pieces
        if not node.element.linked and node.element.block.tag not in HEADING_TAGS
    )
    prose_chars = page.totals(
        (node.element, len(node.text.strip())) for node in prose_nodes
    )
    wrapper_threshold = max(prose_chars[page.body] / 2, MIN_PROSE_CHARS)
    texts = _collect_block_texts(page)
    hinted = [element for element in page.elements if _has_semantic_hints(element)]
    comments = (
        set(filter(_is_comment, hinted))
        | _find_comment_sections(page, texts)
        | _find_nested_articles(page, prose_chars)
    )
    marked = set(filter(_is_marked_as_boilerplate, hinted))
    marked = (
        (marked - _find_content_sections(texts, marked))
        | comments
        | _find_advert_labels(texts, prose_chars)
    )
    unmarked = [element for element in page.elements if element not in marked]
    marked -= around(filter(_is_main_content, hinted))

    def exclude_wrappers(signals: Iterable[Element]) -> set[Element]:
        marked.difference_update(
            wrapper
            for wrapper in around(signals)
            if prose_chars[wrapper] > wrapper_threshold
        )
        boilerplate = page.within(marked)
        return boilerplate - page.within(_find_headlines(page, boilerplate))

    yield exclude_wrappers(element for element in unmarked if element.tag == "h1")
    comment_elements = page.within(comments)
    yield exclude_wrappers(
        {*filter(is_landmark, unmarked), *_find_layout_wrappers(page, texts)}
        - comment_elements
    )
    yield exclude_wrappers(
        set(filter(is_marked_as_article, unmarked)) - comment_elements
    )


def is_landmark(element: Element) -> bool:
    """Return whether an element's tag, role or microdata marks it as an article or the page's main content."""
    return element.tag == "article" or _is_main_content(element)


def is_marked_as_article(element: Element) -> bool:
    """Return whether an element is a landmark or has an article keyword in its class or id."""
    return is_landmark(element) or not ARTICLE_WORDS.isdisjoint(
        _get_name_tokens(element)
    )


def _collect_block_texts(page: Page) -> dict[Element, str]:
    """Map each block to its own text, excluding nested blocks, ordered by where that text starts."""
    fragments = defaultdict(list)
    for node in page.pieces:
        if node.element.block in fragments or not node.text.isspace():
            fragments[node.element.block].append(node.text)
    return {block: "".join(texts).strip() for block, texts in fragments.items()}


def _find_content_sections(
    texts: dict[Element, str], marked: set[Element]
) -> set[Element]:
    """Find sections that look like boilerplate only because their id is a slug of their heading, e.g. "Related work".

    An unmarked sibling must also have a slug id, confirming that the page names its sections this way.
    """

    def extract_letters(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]", text.lower())

    def copy_without_id(section: Element) -> Element:
        return Element(section.tag, section.attributes | {"id": ""}, section.parent)

    headings = (
        block
        for block in texts
        if block.tag in HEADING_TAGS and "id" in block.parent.attributes
    )
    slugged = {
        block.parent
        for block in headings
        if extract_letters(block.parent.attributes["id"])
        == extract_letters(texts[block])
    }
    parents = {section.parent for section in slugged - marked}
    candidates = (section for section in slugged if section.parent in parents)
    return {
        candidate
        for candidate in candidates
        if not _is_marked_as_boilerplate(copy_without_id(candidate))
    }


def _find_comment_sections(page: Page, texts: dict[Element, str]) -> set[Element]:
    """Find comment sections introduced by a heading such as "3 comments".

    If the heading is the first text in its container, the section is the whole container. Otherwise it is the heading
    and its following siblings, unless a heading of equal or higher rank follows, which indicates that it is an article
    section about comments.
    """
    sections = set()
    visited = {page.body}
    mid_container_headings = set()
    for block, text in texts.items():
        is_first_in_parent = block.parent in visit_new_ancestors(block, visited)
        if (
            block.tag in HEADING_TAGS
            and block.tag != "h1"
            and _COMMENTS_HEADING.fullmatch(" ".join(text.split()))
        ):
            if is_first_in_parent:
                sections.add(block.parent)
            else:
                mid_container_headings.add(block)
    trailing_children: dict[Element, list[Element]] = {}
    for element in page.elements:
        if (
            element.parent in trailing_children
            and element.tag in HEADING_TAGS
            and element.tag <= trailing_children[element.parent][0].tag
        ):
            if element not in mid_container_headings:
                del trailing_children[element.parent]
        if element.parent in trailing_children or element in mid_container_headings:
            trailing_children.setdefault(element.parent, []).append(element)
    return sections.union(*trailing_children.values())


def _find_nested_articles(
    page: Page, prose_chars: Mapping[Element, int]
) -> set[Element]:
    """Find articles with no heading inside an article with its own prose, the HTML standard's markup for comments."""
    outer_article: dict[Element, Element | None] = {page.body: None}
    for element in page.elements[1:]:
        outer_article[element] = (
            element.parent
            if element.parent.tag == "article"
            else outer_article[element.parent]
        )
    nested = [
        element
        for element in page.elements
        if element.tag == "article" and outer_article[element]
    ]
    nested_chars = Counter()
    for article in nested:
        nested_chars[outer_article[article]] += prose_chars[article]
    replies = {
        article
        for article in nested
        if prose_chars[outer_article[article]] - nested_chars[outer_article[article]]
        >= MIN_PROSE_CHARS
    }
    return replies - around(
        element for element in page.elements if element.tag in HEADING_TAGS
    )


def _find_advert_labels(
    texts: dict[Element, str], prose_chars: Mapping[Element, int]
) -> set[Element]:
    """Find containers whose only text is an advert label. These are placeholders that a script would have filled."""
    containers = (
        block
        for block in texts
        if block.tag not in PARAGRAPH_TAGS and block.tag not in ("td", "th", "body")
    )
    return {
        block
        for block in containers
        if prose_chars[block] == len(texts[block])
        and texts[block].lower() in _ADVERT_LABELS
    }


def _find_layout_wrappers(page: Page, texts: dict[Element, str]) -> Iterator[Element]:
    """Yield forms that wrap all of the page's text, and sidebar-named containers that wrap the actual sidebar."""
    block_counts = page.totals((block, 1) for block in texts)
    for element in page.elements[1:]:
        if element.tag == "form" and block_counts[element] == len(texts) > 1:
            yield element
        elif (
            element.tag == "aside" or "sidebar" in _get_name_tokens(element)
        ) and "sidebar" in _get_name_tokens(element.parent):
            yield element.parent


def _find_headlines(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Find the first top-ranked heading in each article's or section's own header."""
    header_by_element = {}
    headings = defaultdict(list)
    for element in page.elements:
        is_reachable = (
            element.parent in header_by_element or element.parent not in boilerplate
        )
        if element not in boilerplate or not is_reachable or _is_hidden(element):
            continue
        if element.parent in header_by_element and element.tag not in BOILERPLATE_TAGS:
            header_by_element[element] = header_by_element[element.parent]
            if element.tag in HEADING_TAGS:
                headings[header_by_element[element]].append(element)
        elif element.parent not in boilerplate and _is_article_header(element):
            header_by_element[element] = element
    return {
        min(candidates, key=lambda heading: heading.tag)
        for candidates in headings.values()
    }


def _is_article_header(element: Element) -> bool:
    tokens = _get_name_tokens(element)
    if "header" not in (element.tag, *tokens):
        return False
    return (
        is_landmark(element.parent)
        or element.parent.tag == "section"
        or not POST_WORDS.isdisjoint(tokens)
    )


def _has_semantic_hints(element: Element) -> bool:
    """Return whether an element's tag or attributes hint at its role. Most, such as plain links and paragraphs, don't."""
    has_semantic_tag = element.tag in BOILERPLATE_TAGS or element.tag == "main"
    return has_semantic_tag or not _HINT_ATTRIBUTES.isdisjoint(element.attributes)


def _is_marked_as_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    return (
        _is_hidden(element)
        or not BOILERPLATE_ROLES.isdisjoint(_get_roles(element))
        or _has_name_keyword(element, BOILERPLATE_WORDS)
    )


def _is_comment(element: Element) -> bool:
    return "comment" in element.attributes.get(
        "itemprop", ""
    ).split() or _has_name_keyword(element, COMMENT_WORDS)


def _is_hidden(element: Element) -> bool:
    attrs = element.attributes
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return True
    return not _HIDDEN_CLASSES.isdisjoint(attrs.get("class", "").split())


def _is_main_content(element: Element) -> bool:
    return (
        element.tag == "main"
        or "main" in _get_roles(element)
        or element.attributes.get("itemprop") == "articleBody"
    )


def _has_name_keyword(element: Element, keywords: frozenset[str]) -> bool:
    """Return whether an element's class or id contains one of ``keywords``.

    Common false positives are excluded: headings (named after their text), elements in code blocks (named for syntax
    highlighting) and table headers (often named "header").
    """
    if (
        keywords.isdisjoint(_get_name_tokens(element))
        or element.tag in HEADING_TAGS
        or element.block.tag == "pre"
    ):
        return False
    return "thead" not in (element.tag, element.parent.tag) and element.tag != "th"


def _get_roles(element: Element) -> list[str]:
    return element.attributes.get("role", "").lower().split()


def _get_name_tokens(element: Element) -> list[str]:
    """Split an element's classes and id into lowercase tokens."""
    if not element.attributes:
        return []
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    tokenized_names = (
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
        for name in names
    )
    tokens = (
        word
        for words in tokenized_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )
    return [
        compound[1] if (compound := _COMPOUND_NAME.fullmatch(word)) else word
        for word in tokens
    ]
