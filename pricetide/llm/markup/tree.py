"""Parse arbitrary HTML into an element tree, inferring omitted tags.

Implements the rules of the HTML standard that affect visible text. The parser is iterative and runs
in linear time, even on deeply nested or malformed pages.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

from pricetide.llm.markup.elements import (
    BLOCK_TAGS,
    CELL_TAGS,
    DOCUMENT_STRUCTURE_TAGS,
    ESCAPABLE_RAW_TEXT_TAGS,
    FOREIGN_TAGS,
    HEADING_TAGS,
    IMPLIED_END_TAGS,
    NON_RENDERED_TAGS,
    RAW_TEXT_TAGS,
    ROW_GROUP_TAGS,
    SCOPE_TAGS,
    TABLE_STRUCTURE_TAGS,
    TABLE_PART_TAGS,
    VOID_TAGS,
)

_MARKUP = re.compile(
    r"""<(?:
        (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?  # a tag
        | !--(?:-?>|.*?(?:--!?>|\Z))  # a comment
        | [!?/][^>]*+>?  # a doctype, or what counts as a comment
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.I | re.A) for tag in RAW_TEXT_TAGS
}
# Numeric references this long are invalid code points and may exceed Python's int parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_STRUCTURAL = BLOCK_TAGS | SCOPE_TAGS
_CLOSED_THROUGH_BLOCKS = (
    _STRUCTURAL | NON_RENDERED_TAGS | FOREIGN_TAGS | {"a", "select"}
)
_TABLE_SCOPES = ("table", "template")


class Element:
    """An HTML element whose children are elements or text strings."""

    __slots__ = ("attribute_text", "children", "holds_table", "tag")

    def __init__(self, tag: str, attribute_text: str = "") -> None:
        self.tag = tag
        self.attribute_text = attribute_text
        self.children: list[Element | str] = []
        self.holds_table = False

    def attributes(self) -> dict[str, str]:
        """Parse attributes lazily, since few are needed. Duplicates keep their first value."""
        matches = reversed(_ATTRIBUTE.findall(self.attribute_text))
        return {name.lower(): "".join(values) for name, *values in matches}


def decode(text: str) -> str:
    """Decode the HTML character references in `text`."""
    if "&" not in text:
        return text
    return unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


class Page:
    """A parsed HTML page with its `body` element, optional `title` and `style_sheets`."""

    def __init__(self, html: str) -> None:
        self.body = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._structural_depths = [0]
        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
        )
        self._parse(html.replace("\0", ""))

    def _parse(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._insert(decode(html[position : markup.start()]))
            position = markup.end()
            is_end_tag, name, attribute_text = markup.groups()
            if not name or (tag := name.lower()) in DOCUMENT_STRUCTURE_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif attribute_text.endswith("/") and (
                tag in FOREIGN_TAGS or self._nearest(FOREIGN_TAGS)
            ):
                self._insert(Element(tag, attribute_text))
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                content_end, tag_end = (
                    end_match.span() if end_match else (len(html), len(html))
                )
                self._raw_text(Element(tag, attribute_text), html[position:content_end])
                position = tag_end
            else:
                self._start(tag, attribute_text)
        if position < len(html):
            self._insert(decode(html[position:]))

    def _raw_text(self, element: Element, content: str) -> None:
        element.children.append(
            decode(content) if element.tag in ESCAPABLE_RAW_TEXT_TAGS else content
        )
        if (
            element.tag == "title"
            and self.title is None
            and not self._nearest(FOREIGN_TAGS)
        ):
            self.title = " ".join(element.children[0].split())
        elif element.tag == "style" and "print" not in element.attribute_text:
            self.style_sheets.append(content)
        self._insert(element)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in TABLE_PART_TAGS:
            if not self._depths["table"]:
                return
            self._enter_table_for(tag)
        elif tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close(HEADING_TAGS, ())
            elif tag == "table" and self._open[-1].tag in TABLE_STRUCTURE_TAGS:
                self._close((tag,), ())
            if tag == "table" and self._depths[tag]:
                self._open[self._depths[tag][-1]].holds_table = True
        element = Element(tag, attribute_text)
        if tag in VOID_TAGS:
            self._insert(element)
        else:
            self._push(element)

    def _enter_table_for(self, tag: str) -> None:
        """Pop the stack to the required parent of this table tag, creating it if missing."""
        table_depth = self._nearest(_TABLE_SCOPES)
        parent_tags = (
            TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._pop_to(max(table_depth, self._nearest(parent_tags)) + 1)
        if parent_tags and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _end(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._pop_to(len(self._open) - 1)
        elif tag in TABLE_PART_TAGS or tag in _TABLE_SCOPES:
            self._close((tag,), () if tag == "template" else _TABLE_SCOPES)
        elif tag in _CLOSED_THROUGH_BLOCKS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._insert(Element(tag))
        elif tag == "br":
            self._insert(Element(tag))
        elif (depth := self._nearest((tag,))) > self._structural_depths[-1]:
            self._pop_to(depth)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(scope_tags):
            return False
        self._pop_to(depth)
        return True

    def _insert(self, node: Element | str) -> None:
        """Insert a node, moving table content outside cells before the table (foster parenting)."""
        parent = self._open[-1]
        if (
            parent.tag in TABLE_STRUCTURE_TAGS
            and getattr(node, "tag", None) not in TABLE_PART_TAGS
        ):
            self._open[self._depths["table"][-1] - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _push(self, element: Element) -> None:
        self._insert(element)
        self._depths[element.tag].append(len(self._open))
        if element.tag in _STRUCTURAL:
            self._structural_depths.append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in _STRUCTURAL:
                self._structural_depths.pop()
