"""Render the visible content of an element tree as plain text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pricetide.llm.markup.elements import (
    INDENTED_TAGS,
    LIST_TAGS,
    NON_RENDERED_TAGS,
    LINE_BREAKING_TAGS,
    PREFORMATTED_TAGS,
    SPACED_BLOCK_TAGS,
)
from pricetide.llm.markup.layout import MAX_SPAN, Cell, TextFlow, align_table
from pricetide.llm.markup.styles import Styles
from pricetide.llm.markup.tree import Element, Page, decode

_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
)
_NON_TEXT_INPUT_TYPES = (
    "checkbox",
    "color",
    "file",
    "hidden",
    "image",
    "password",
    "radio",
    "range",
)
_TABLE_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
_ROMAN_DIGITS = (
    ("", "c", "cc", "ccc", "cd", "d", "dc", "dcc", "dccc", "cm"),
    ("", "x", "xx", "xxx", "xl", "l", "lx", "lxx", "lxxx", "xc"),
    ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"),
)


def _parse_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = _INTEGER.match(attributes.get(name, ""))
    return int(match[1]) if match else default


def _children_with_tag(element: Element, tag: str) -> list[Element]:
    return [child for child in element.children if getattr(child, "tag", None) == tag]


class _ListMarkers:
    """Generates the bullets or numbers for a single list."""

    def __init__(self, element: Element) -> None:
        self._style = None
        if element.tag == "ol":
            attributes = element.attributes()
            self._style = attributes.get("type", "1")
            self._step = -1 if "reversed" in attributes else 1
            default_start = (
                len(_children_with_tag(element, "li")) if self._step < 0 else 1
            )
            self._next = _parse_int_attribute(attributes, "start", default_start)

    def take(self, item: Element) -> str:
        if self._style is None:
            return "- "
        number = _parse_int_attribute(item.attributes(), "value", self._next)
        self._next, label = number + self._step, str(number)
        if self._style in ("a", "A") and 0 < number <= 26:
            label = chr(ord("a") + number - 1)
        elif self._style in ("i", "I") and 0 < number < 1000:
            label = "".join(
                numerals[int(digit)]
                for numerals, digit in zip(_ROMAN_DIGITS, label.zfill(3))
            )
        return f"{label.upper() if self._style.isupper() else label}. "


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    flow: TextFlow
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None

    def inside(self, element: Element, style: dict[str, str]) -> "_Context":
        if not style and element.tag not in PREFORMATTED_TAGS:
            return self
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        default_white_space = (
            "pre" if self.preformatted or element.tag in PREFORMATTED_TAGS else "normal"
        )
        white_space = style.get("white-space", default_white_space)
        return self._replace(
            visible=visible, preformatted=white_space.startswith(("pre", "break"))
        )


def _is_removed(element: Element, style: dict[str, str]) -> bool:
    is_closed = element.tag == "dialog" and "open" not in element.attributes()
    return (
        is_closed or element.tag in NON_RENDERED_TAGS or style.get("display") == "none"
    )


def _margin(element: Element, style: dict[str, str], context: _Context) -> int:
    """Return the number of line breaks before and after an element."""
    tag = element.tag
    display = style.get("display", "")
    if display.startswith(("inline", "contents")):
        return 0
    if tag in SPACED_BLOCK_TAGS and not (tag in LIST_TAGS and context.markers):
        return 2
    return int(tag in LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)


def _visible_content(element: Element) -> list[Element | str]:
    """Return the children to render, or the displayed value of an input element."""
    children = element.children
    if element.tag == "input":
        attributes = element.attributes()
        shows_value = attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
        return [f" {decode(attributes.get('value', ''))} "] if shows_value else []
    if element.tag == "details" and "open" not in element.attributes():
        return _children_with_tag(element, "summary")[:1]
    if element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


class _Renderer:
    """Element tree renderer. Methods yield generators for nested elements to avoid recursion."""

    def __init__(self, page: Page) -> None:
        self._styles = Styles(page)

    def element(self, element: Element, context: _Context) -> Iterator[Iterator]:
        style = self._styles.of(element)
        tag = element.tag
        flow = context.flow
        if _is_removed(element, style):
            return
        margin = _margin(element, style, context)
        context = context.inside(element, style)
        flow.separate(margin)
        marker = "  " if tag in INDENTED_TAGS else ""
        if tag == "li" and margin:
            marker = context.markers.take(element) if context.markers else "- "
        elif tag in LIST_TAGS:
            context = context._replace(markers=_ListMarkers(element))
        elif tag == "br":
            flow.break_line()
        if marker:
            flow.indent(marker)

        # A table containing other tables is a layout table, so its cells are rendered sequentially.
        if tag == "table" and not element.holds_table:
            yield self._table(element, context)
        else:
            for child in _visible_content(element):
                if not isinstance(child, str):
                    yield self.element(child, context)
                elif context.visible and context.preformatted:
                    flow.add_lines(child.split("\n"))
                elif context.visible:
                    flow.add_text(child)
        if marker:
            flow.outdent()
        flow.separate(margin)

    def _parts(
        self, parent: Element, context: _Context
    ) -> Iterator[tuple[Element, _Context]]:
        """Yield each rendered table part with its context, in display order."""
        for part in sorted(
            parent.children, key=lambda child: _TABLE_ORDER.get(child.tag, 0)
        ):
            if not _is_removed(part, style := self._styles.of(part)):
                yield part, context.inside(part, style)

    def _table(self, table: Element, context: _Context) -> Iterator[Iterator]:
        rows = []
        for group, group_context in self._parts(table, context):
            if group.tag == "caption":
                yield self.element(group, context)
                continue
            for row, row_context in self._parts(group, group_context):
                rows.append([])
                for cell, _ in self._parts(row, row_context):
                    flow, attributes = TextFlow(), cell.attributes()
                    yield self.element(
                        cell, row_context._replace(flow=flow, markers=None)
                    )
                    spans = (
                        _parse_int_attribute(attributes, name, 1)
                        for name in ("colspan", "rowspan")
                    )
                    clamped_spans = (min(max(span, 1), MAX_SPAN) for span in spans)
                    rows[-1].append(Cell(flow.text().split("\n"), *clamped_spans))
        context.flow.add_lines(list(align_table(rows)))


def render(page: Page) -> str:
    """Render all visible content of a page as formatted plain text."""
    flow = TextFlow()
    stack = [_Renderer(page).element(page.body, _Context(flow))]
    while stack:
        if child_generator := next(stack[-1], None):
            stack.append(child_generator)
        else:
            stack.pop()
    return flow.text()
