"""Lay out text blocks as tables. Cells are held by reference, so nested tables copy no text until rendering."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

_CELL_GAP = 2


class Box(NamedTuple):
    """A layout box. ``parts`` holds text lines and nested boxes in reading order, each with its relative x and y."""

    width: int
    height: int
    parts: Sequence[tuple[int, int, str | Box]]


class Cell(NamedTuple):
    """The lines and boxes of a table cell spanning from ``column`` (inclusive) to ``end`` (exclusive)."""

    column: int
    end: int
    content: Sequence[str | Box]


def stack_vertically(content: Sequence[str | Box]) -> Box:
    """Stack lines and boxes from top to bottom in a single box."""
    width, height, parts = 0, 0, []
    for part in content:
        parts.append((0, height, part))
        part_width, part_height = (
            (_display_width(part), 1) if isinstance(part, str) else part[:2]
        )
        width = max(width, part_width)
        height = height + part_height
    return Box(width, height, parts)


def indent_box(prefix: str, box: Box) -> Box:
    """Place ``box`` to the right of ``prefix``, which holds the indentation and any list markers."""
    return Box(
        len(prefix) + box.width,
        box.height,
        [(0, 0, prefix.rstrip(" ")), (len(prefix), 0, box)],
    )


def align_columns(rows: Sequence[Sequence[Cell]], max_cell_width: int | None) -> Box:
    """Pad cells into aligned columns, dropping their blank lines to keep each row contiguous."""
    boxes = [
        [
            (column, end, stack_vertically(list(filter(None, content))))
            for column, end, content in cells
        ]
        for cells in rows
    ]
    spans_by_end = defaultdict(list)
    for column, end, box in (
        cell for cells in boxes for cell in cells if cell[2].width
    ):
        spans_by_end[end].append(
            (column, min(box.width, max_cell_width or box.width) + _CELL_GAP)
        )
        spans_by_end.setdefault(column, [])
    offsets, offset = {}, 0
    for boundary in sorted(spans_by_end):
        offsets[boundary] = offset = max(
            [
                offset,
                *(offsets[column] + width for column, width in spans_by_end[boundary]),
            ]
        )
    height, parts = 0, []
    for cells in boxes:
        parts += [
            (offsets[column], height, box) for column, _, box in cells if box.width
        ]
        height += max((box.height for _, _, box in cells), default=0)
    return Box(max((x + box.width for x, _, box in parts), default=0), height, parts)


def render_content(content: Sequence[str | Box]) -> str:
    """Render a sequence of lines and boxes as newline-separated text."""
    return "\n".join(
        part if isinstance(part, str) else _render_box(part) for part in content
    )


def _render_box(box: Box) -> str:
    lines = [[] for _ in range(box.height)]
    line_widths = [0] * box.height
    stack: list[tuple[int, int, str | Box]] = [(0, 0, box)]
    while stack:
        x, y, part = stack.pop()
        if not isinstance(part, str):
            stack += [(x + dx, y + dy, child) for dx, dy, child in reversed(part.parts)]
        elif part:
            padding = (
                x - line_widths[y] if x > line_widths[y] or not lines[y] else _CELL_GAP
            )
            lines[y].append(" " * padding + part)
            line_widths[y] += padding + _display_width(part)
    return "\n".join(map("".join, lines))


def _display_width(text: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, and attached combining characters as 0."""
    if text.isascii():
        return len(text)
    return (
        sum(
            1 + (unicodedata.east_asian_width(ch) in "WF")
            for ch in text
            if not unicodedata.combining(ch)
        )
        or 1
    )
