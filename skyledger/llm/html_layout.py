"""Render an HTML tree as plain text with block spacing, list markers and aligned tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from skyledger.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# A longer cell overflows its column, rather than padding every other row to its length.
MAX_COLUMN_WIDTH = 80
COLUMN_GAP = 2

# Elements that browsers render with margins, line breaks, indentation or preserved whitespace.
_SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option"}
_INDENTED_TAGS = frozenset(("blockquote", "dd"))
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
_INDENT = "    "
_MAX_COLSPAN = 1000
_WHITESPACE_PATTERN = re.compile("[ \t\n\f\r]+")
_NON_LATIN_PATTERN = re.compile("[^\0-\u02ff]")


def _display_width(line: str) -> int:
    """Return the number of columns the line occupies on a fixed-width display."""
    return len(line) + sum(
        (east_asian_width(char) in "WF") - bool(combining(char))
        for char in _NON_LATIN_PATTERN.findall(line)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    """A rendered table cell spanning columns ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: int
    stop: int
    lines: list[str]


class _TextFlow:
    """Line buffer for one layout box. Defers breaks until text follows so that margins collapse."""

    def __init__(self, preformatted: bool = False, in_item: bool = False) -> None:
        self._lines: list[list[str]] = []
        self._preformatted = preformatted
        self._in_item = in_item
        self._breaks_owed, self._space_owed = 0, False
        self._numbering: tuple[int, int] | None = None

    def lay_out(self, nodes: Iterable[Element | str]) -> list[str]:
        """Lay out the nodes in this box and return the rendered lines."""
        self._add(nodes)
        return ["".join(fragments).rstrip(" ") for fragments in self._lines]

    def _write(self, text: str) -> None:
        if not self._lines or self._breaks_owed:
            self._lines += [[] for _ in range(self._breaks_owed if self._lines else 1)]
        elif self._space_owed:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks_owed, self._space_owed = 0, False

    def _add_text(self, text: str) -> None:
        if self._preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self._breaks_owed += line_index > 0
                if line:
                    self._write(line)
            return
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space_owed |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space_owed = text.endswith(" ")

    def _add_lines(self, lines: Iterable[str], marker: str = "") -> None:
        """Append a nested box's lines, prefixing the first with ``marker`` and indenting the rest."""
        for line_index, line in enumerate(lines):
            self._breaks_owed = max(self._breaks_owed, 1)
            self._write((" " * len(marker) if line_index else marker) + line)

    def _add(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node)
            elif node.tag == "br":
                self._breaks_owed += 1
            else:
                is_spaced = node.tag in _SPACED_TAGS and not (
                    self._in_item and node.tag in LIST_TAGS
                )
                margin = 2 if is_spaced else int(node.tag in _LINE_BREAK_TAGS)
                self._breaks_owed = max(self._breaks_owed, margin)
                self._add_element(node)
                self._breaks_owed = max(self._breaks_owed, margin)

    def _add_element(self, element: Element) -> None:
        tag, children = element.tag, element.children
        if tag == "table":
            self._add_table(element)
        elif tag in LIST_TAGS:
            self._add_list(element)
        elif tag == "li":
            lines = _TextFlow(self._preformatted, in_item=True).lay_out(children)
            self._add_lines(lines, self._next_marker(element))
        elif tag in _INDENTED_TAGS:
            self._add_lines(_TextFlow(self._preformatted).lay_out(children), _INDENT)
        elif tag in _PREFORMATTED_TAGS:
            self._add_lines(_TextFlow(preformatted=True).lay_out(children))
        else:
            self._add(children)

    def _add_list(self, element: Element) -> None:
        outer_numbering, self._numbering = self._numbering, None
        if element.tag == "ol" and "reversed" in element.attributes:
            item_count = sum(
                getattr(child, "tag", None) == "li" for child in element.children
            )
            self._numbering = _parse_int_attribute(element, "start", item_count), -1
        elif element.tag == "ol":
            self._numbering = _parse_int_attribute(element, "start", 1), 1
        self._add(element.children)
        self._numbering = outer_numbering

    def _next_marker(self, item: Element) -> str:
        if self._numbering is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._numbering[0])
        step = self._numbering[1]
        self._numbering = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        """Render a table with its caption and other non-cell content above it, as browsers do."""
        non_cell_nodes: list[Element | str] = []
        grid, span_ends = [], {}
        for row_index, cells in enumerate(_iter_table_rows(table, non_cell_nodes)):
            row, start = [], 0
            for cell in cells:
                while start in span_ends and span_ends[start][0] > row_index:
                    start = span_ends[start][1]
                stop = start + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                span_ends[start] = (
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                    stop,
                )
                row.append(
                    _Cell(
                        start,
                        stop,
                        _TextFlow(self._preformatted).lay_out(cell.children),
                    )
                )
                start = stop
            grid.append([cell for cell in row if cell.lines])
        self._add(non_cell_nodes)
        self._add_lines(_render_grid(grid))


def _iter_table_rows(
    table: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells, header first and footer last. Add other nodes to ``non_cell_nodes``."""

    def select_children(parent: Element, tags: Iterable[str]) -> list[Element]:
        matched: list[Element] = []
        for child in parent.children:
            (matched if getattr(child, "tag", None) in tags else non_cell_nodes).append(
                child
            )
        return matched

    groups = select_children(table, ROW_GROUP_TAGS | {"tr"})
    for group in sorted(
        groups, key=lambda node: (node.tag != "thead", node.tag == "tfoot")
    ):
        for row in [group] if group.tag == "tr" else select_children(group, ["tr"]):
            yield select_children(row, CELL_TAGS)


def _compute_column_offsets(grid: list[list[_Cell]]) -> dict[int, int]:
    """Return each column's smallest offset that leaves room for the cells ending before it."""
    cells_by_stop: dict[int, list[_Cell]] = {}
    for cell in (cell for row in grid for cell in row):
        cells_by_stop.setdefault(cell.first, [])
        cells_by_stop.setdefault(cell.stop, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_stop):
        for cell in cells_by_stop[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.first] + width + COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _render_grid(grid: list[list[_Cell]]) -> Iterator[str]:
    offsets = _compute_column_offsets(grid)
    for row in filter(None, grid):
        lines: list[list[str]] = [
            [] for _ in range(max(len(cell.lines) for cell in row))
        ]
        widths = [0] * len(lines)
        for cell in row:
            for i, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.first] - widths[i], COLUMN_GAP if widths[i] else 0
                )
                lines[i].append(" " * padding + text)
                widths[i] += padding + _display_width(text)
        yield from map("".join, lines)


def render_text(root: Element) -> str:
    """Render a tree as text, without surrounding blank lines or trailing spaces on any line."""
    return "\n".join(_TextFlow().lay_out(root.children))
