"""Extract labelled values from the parameter lists of an HTML page.

Spark's ``xpath`` requires well-formed XML and a regex can't distinguish direct children from deeper descendants,
so this step runs Python's lenient HTML parser in a pandas UDF over Arrow batches.
"""

import re
import sys
from collections.abc import Sequence
from html.parser import HTMLParser
from types import SimpleNamespace

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, when

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS class substrings that identify a parameter list and its values.
LIST_CLASS = "param_list"
VALUE_CLASS = "value"

# HTML void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Used to truncate numeric character references to eight digits, which is already outside the Unicode range.
# Python raises an error when converting an integer with thousands of digits.
_LONG_CHARACTER_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _ParameterListParser(HTMLParser):
    """Collect the text of each ``ul > li > div`` value and the ``span`` labels of its ``li``, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [SimpleNamespace(tag=None, role=None, labels=None)]
        self.values = []
        self.text = []

    def handle_starttag(self, tag, attrs):
        self.end_text()
        if tag == "li":
            self.handle_endtag("li")
        if tag in ("p", "div", "ul") and self.open[-1].tag == "p":
            self.open.pop()
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        classes = next((value or "" for name, value in attrs if name == "class"), "")
        role = None
        if tag == "ul" and LIST_CLASS in classes:
            role = "list"
        elif tag == "li" and parent.role == "list":
            role = "item"
        elif tag == "span" and parent.role == "item":
            role = "label"
        elif tag == "div" and parent.role == "item" and VALUE_CLASS in classes:
            role = "value"
        self.open.append(
            SimpleNamespace(
                tag=tag, role=role, labels=set() if role == "item" else parent.labels
            )
        )

    def handle_endtag(self, tag):
        self.end_text()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if tag == "li" and self.open[depth].tag in ("ul", "ol"):
                return

    def handle_data(self, data):
        if self.open[-1].role in ("label", "value"):
            self.text.append(data)

    def handle_comment(self, data):
        self.end_text()

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...>`` as a comment, as browsers do. The base parser would fail on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_text(self):
        text, element = "".join(self.text), self.open[-1]
        self.text.clear()
        if text and element.role == "label":
            element.labels.add(text)
        elif text:
            self.values.append((element.labels, text))


def parse_parameters(html: str | None, labels: Sequence[str]) -> list[str | None]:
    """Return the first value for each label, untrimmed, or ``None`` if missing. Malformed markup is skipped."""
    parser = _ParameterListParser()
    # The trailing "<" flushes the last text node. Closing the parser instead would emit a truncated tag as text.
    parser.feed(_LONG_CHARACTER_NUMBER.sub(r"&#\1", html or "") + "<")
    parser.end_text()
    return [
        next(
            (text for item_labels, text in parser.values if label in item_labels), None
        )
        for label in labels
    ]


def extract_page_parameters(html: Column, labels: Sequence[str]) -> Column:
    """Return an array of the page's value for each label. Pages with no parameter list are not sent to Python."""

    @pandas_udf("array<string>")
    def parse_parameters_udf(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: parse_parameters(page, labels))

    return parse_parameters_udf(when(html.contains(LIST_CLASS), html))
