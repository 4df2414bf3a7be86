"""Plain-text layout: text flow with indentation and list markers, and aligned tables."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

# Padding limits keep the output size proportional to the input. They never truncate text.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000
MAX_SPAN = 100

COLUMN_GAP = 2

_OTHER_SPACE = re.compile("[\t\n\f\r]")
_SPACES = re.compile("  +")


class TextFlow:
    """Text buffer that defers spaces and line breaks to avoid trailing or redundant whitespace."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._indents = [""]
        self._marked_indent = ""
        self._breaks = 0
        self._space = False

    def add_text(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        if "\n" in text or "\t" in text or "\f" in text or "\r" in text:
            text = _OTHER_SPACE.sub(" ", text)
        if "  " in text:
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def add_lines(self, lines: Sequence[str]) -> None:
        """Append lines, preserving spaces and line breaks."""
        for line_index, line in enumerate(lines):
            self._breaks += line_index > 0
            if line:
                self._write(line)

    def break_line(self) -> None:
        self._breaks += 1

    def separate(self, min_breaks: int) -> None:
        """Request at least `min_breaks` line breaks. Margins of adjacent blocks collapse."""
        if min_breaks > self._breaks and not self._marked_indent:
            self._breaks = min_breaks

    def indent(self, marker: str) -> None:
        """Indent by the width of `marker` and prefix the next line with it."""
        parent_indent = self._indents[-1][:MAX_INDENT]
        if not marker.isspace():
            self._marked_indent = (
                self._marked_indent[:MAX_INDENT] or parent_indent
            ) + marker
        self._indents.append(parent_indent + " " * len(marker))

    def outdent(self) -> None:
        self._indents.pop()
        self._marked_indent = ""

    def text(self) -> str:
        return "".join(self._parts).replace("\xa0", " ")

    def _write(self, text: str) -> None:
        if self._breaks or not self._parts:
            newlines = "\n" * self._breaks if self._parts else ""
            self._parts.append(newlines + (self._marked_indent or self._indents[-1]))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self._marked_indent = 0, False, ""


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def display_width(text: str) -> int:
    """Return the number of columns that `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )


def _cell_start_columns(rows: Sequence[Sequence[Cell]]) -> list[list[int]]:
    """Return each cell's start column, skipping columns occupied by a rowspan from above."""
    occupied_until: dict[int, int] = {}
    starts_by_row = []
    for row_index, row in enumerate(rows):
        column, starts = 0, []
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            starts.append(column)
            if cell.rows > 1:
                spanned_columns = range(column, column + cell.columns)
                occupied_until.update(
                    dict.fromkeys(spanned_columns, row_index + cell.rows)
                )
            column += cell.columns
        starts_by_row.append(starts)
    return starts_by_row


def _column_offsets(cells: Sequence[tuple[int, Cell]]) -> dict[int, int]:
    """Compute each column's character offset from the widths of the cells that end before it."""
    cells_by_end: dict[int, list[tuple[int, int]]] = {column: [] for column, _ in cells}
    for column, cell in cells:
        width = min(max(map(display_width, cell.lines)), MAX_COLUMN_WIDTH)
        cells_by_end.setdefault(column + cell.columns, []).append((column, width))
    offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        ends = (
            offsets[start] + width + COLUMN_GAP
            for start, width in cells_by_end[column]
            if width
        )
        offsets[column] = offset = min(max(offset, *ends, 0), MAX_TABLE_WIDTH)
    return offsets


def align_table(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    """Yield the lines of a table with left-aligned columns."""
    starts_by_row = _cell_start_columns(rows)
    offsets = _column_offsets(
        [pair for row_layout in zip(starts_by_row, rows) for pair in zip(*row_layout)]
    )
    for starts, row in zip(starts_by_row, rows):
        for texts in zip_longest(*(cell.lines for cell in row)):
            parts, line_width = [], 0
            for column, text in zip(starts, texts):
                if text:
                    padding = max(
                        offsets[column] - line_width, COLUMN_GAP if parts else 0
                    )
                    parts += " " * padding, text
                    line_width += padding + display_width(text)
            if parts:
                yield "".join(parts)
