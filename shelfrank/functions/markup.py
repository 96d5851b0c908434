"""Lenient HTML parsing and element lookup.

Spark's XML functions reject real-world HTML and regular expressions cannot handle nesting, so this
is the only extraction step that runs in Python.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from html import unescape
from html.entities import html5

_TAG_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*+>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*+>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >
      | [!?/][^>]*+>?
      | [a-z].*   # a tag cut off by the end of the page
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_SUFFIXES = frozenset(["/", " /", "\t/", "\n/", '"/', "'/"])
# The elements that HTML defines as having no content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CHAR_REFERENCE_PATTERN = re.compile(r"&(?:#[xX]?[0-9A-Fa-f]+;?|([A-Za-z0-9]+[;=]?))")

DOCUMENT_ROOT = -1


def _unescape_attribute(value: str) -> str:
    """Decode entities. Unlike in text, skip names without `;` followed by `=` or an alphanumeric (`?a=1&copy=2`)."""
    if "&" not in value:
        return value
    return _CHAR_REFERENCE_PATTERN.sub(
        lambda match: html5.get(match[1], match[0]) if match[1] else unescape(match[0]),
        value,
    )


class Page:
    """A parsed HTML page. Elements are identified by their start tag index, and None means a missing element.

    Every method accepts None and returns None or an empty list, so lookups can be chained without null checks.
    """

    def __init__(self, html: str):
        parts = _TAG_PATTERN.split(html)
        self._raw_attributes = raw_attributes = parts[2::3]
        self._text_after = parts[3::3]
        self._parsed_attributes: dict[str, dict[str, str]] = {}
        self._starts = starts = defaultdict(list)
        # Unclosed elements extend to the end of the page, as does DOCUMENT_ROOT, which uses the last slot.
        self._ends = ends = [len(raw_attributes)] * (len(raw_attributes) + 1)
        # Track open elements in both a global stack and per-tag stacks, so end tags are matched in O(1).
        open_stack: list[list[int]] = []
        open_by_tag = defaultdict(list)
        for index, tag in enumerate(parts[1::3]):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] != "/":
                starts[tag].append(index)
                if (
                    tag in _VOID_ELEMENTS
                    or raw_attributes[index][-2:] in _SELF_CLOSING_SUFFIXES
                ):
                    ends[index] = index
                else:
                    open_stack.append(tag_stack := open_by_tag[tag])
                    tag_stack.append(index)
            elif tag_stack := open_by_tag[tag[1:]]:
                while (innermost := open_stack.pop()) is not tag_stack:
                    ends[innermost.pop()] = index
                ends[tag_stack.pop()] = index

    def all(
        self, ancestor: int | None, tag: str, attribute: str = "", value: str = ""
    ) -> list[int]:
        """Return all `tag` descendants of `ancestor`, optionally filtered by attribute value."""
        elements = self._inside(ancestor, tag)
        return (
            [element for element in elements if self._has(element, attribute, value)]
            if attribute
            else elements
        )

    def first(
        self, ancestor: int | None, tag: str, attribute: str = "", value: str = ""
    ) -> int | None:
        """Return the first matching descendant in document order, or None."""
        for element in self._inside(ancestor, tag):
            if not attribute or self._has(element, attribute, value):
                return element
        return None

    def last(
        self, ancestor: int | None, tag: str, attribute: str = "", value: str = ""
    ) -> int | None:
        """Return the last matching descendant in document order, or None."""
        return max(self.all(ancestor, tag, attribute, value), default=None)

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return an attribute's value with HTML entities decoded."""
        if element is None:
            return None
        raw = self._raw_attributes[element]
        parsed = self._parsed_attributes.get(raw)
        if parsed is None:
            parsed = self._parsed_attributes[raw] = {
                key.lower(): _unescape_attribute(
                    double_quoted or single_quoted or unquoted
                )
                for key, double_quoted, single_quoted, unquoted in reversed(
                    _ATTRIBUTE_PATTERN.findall(raw)
                )
            }
        return parsed.get(name)

    def text(self, element: int | None) -> str | None:
        """Return all text inside an element, concatenated without a separator."""
        if element is None:
            return None
        return "".join(map(unescape, self._text_after[element : self._ends[element]]))

    def _inside(self, ancestor: int | None, tag: str) -> list[int]:
        if ancestor is None:
            return []
        starts = self._starts[tag]
        return starts[
            bisect_right(starts, ancestor) : bisect_right(starts, self._ends[ancestor])
        ]

    def _has(self, element: int, attribute: str, value: str) -> bool:
        raw = self._raw_attributes[element]
        if value not in raw and "&" not in raw:
            return False
        actual = self.attribute(element, attribute)
        return actual == value or (
            attribute == "class" and actual is not None and value in actual.split()
        )
