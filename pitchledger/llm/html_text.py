"""Extract all visible text from web pages as formatted plain text. Each page is rendered by the task that scans it."""

from __future__ import annotations

import re
from collections.abc import Set
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.llm.frames import make_text_udf, with_fields
from pitchledger.llm.html_boxes import (
    Box,
    Cell,
    align_columns,
    indent_box,
    render_content,
    stack_vertically,
)
from pitchledger.llm.html_styles import StyleSheet
from pitchledger.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    Visit,
    build_tree,
    run_visits,
)

# Tags that a browser's default style sheet hides, gives margins, or preformats, assuming scripting is enabled.
_NON_RENDERED_TAGS = frozenset(
    "script style title template noscript noembed noframes iframe audio video canvas datalist rp desc metadata".split()
)
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | {"p", "blockquote", "dl", "figure", "hr", "listing", "pre", "table", "xmp"}
)
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"caption", "tr", "option"}
_PREFORMATTED_TAGS = frozenset("pre listing textarea xmp".split())
_INDENTED_TAGS = frozenset("blockquote dd".split())

_SPACE_TO_COLLAPSE = re.compile(r"[ \t\n\f\r](?:[ \t\n\f\r]+|(?<! ))")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, max_cell_width: int | None = None) -> DataFrame:
    """Add a ``text`` column by applying ``render_page`` to ``html``. Null or blank pages produce an empty string."""

    def render_pages(batch: pa.Array) -> dict[str, Any]:
        encoded = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                render_page(html.decode(errors="replace"), max_cell_width)
                for html in encoded
            ]
        }

    return with_fields(pages, make_text_udf(render_pages, "text string")("html"))


def render_page(html: str, max_cell_width: int | None = None) -> str:
    """Render all visible text of a page, including menus and footers, at any nesting depth.

    Blocks start a new line; paragraphs, headings, lists and tables are surrounded by blank lines. List items get a dash
    or number and are indented by depth. Visibility depends on an element's tag, its ``hidden`` or ``open`` attribute,
    its inline style and the page's ``StyleSheet``.

    Table cells are padded into columns. If ``max_cell_width`` is set, a wider cell shifts only the rest of its own row.
    Cells of layout tables are stacked vertically instead. A layout table either has a presentational role, or contains
    paragraphs or tables but has no header and at most one row with multiple non-empty cells.
    """
    builder = _PageBuilder(max_cell_width)
    root = build_tree(html)
    run_visits(builder.add(root, _InheritedStyle(StyleSheet(root))))
    return render_content(builder.finish())


class _InheritedStyle(NamedTuple):
    """The style state that an element inherits from its parent."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _PageBuilder:
    """Accumulates rendered text lines and table boxes in reading order."""

    def __init__(self, max_cell_width: int | None) -> None:
        self._max_cell_width = max_cell_width
        self._lines: list[str | Box] = []
        self._line: list[str] = []
        self._space_due = self._margin_due = False
        # `_lead` is the prefix of the next line: the indentation plus any pending list markers.
        self._indent = self._lead = ""
        self._item_number, self._item_step = 0, 0

    def finish(self) -> list[str | Box]:
        self._end_line()
        non_empty_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def add(self, element: Element, inherited: _InheritedStyle) -> Visit:
        display, style = _compute_style(element, inherited)
        if display == "none":
            return
        is_block = not display.startswith(("inline", "contents"))
        has_margin = element.tag in _MARGIN_TAGS and not (
            element.tag in LISTS and style.in_list
        )
        if is_block:
            self._end_line(has_margin)
        indent = self._indent
        marker = self._marker(element) if is_block else ""
        self._indent, self._lead = indent + " " * len(marker), self._lead + marker
        yield from self._add_content(element, style)
        if is_block:
            self._end_line(has_margin)
        self._indent, self._lead = indent, self._lead[: len(indent)]

    def _marker(self, element: Element) -> str:
        if element.tag != "li":
            return "  " if element.tag in _INDENTED_TAGS else ""
        self._item_number = _get_int_attribute(
            element, "value", self._item_number + self._item_step
        )
        return f"{self._item_number}. " if self._item_step else "- "

    def _add_content(self, element: Element, style: _InheritedStyle) -> Visit:
        tag, attributes, children = element
        outer_list_state = self._item_number, self._item_step
        if tag == "br":
            self._break_line()
        elif tag == "table":
            yield self._add_table(element, style)
            return
        elif tag == "input" and attributes.get("type", "text").lower() in (
            "text",
            "search",
            "submit",
            "button",
        ):
            children = [attributes.get("value", "")]
        elif tag == "details" and "open" not in attributes:
            children = _find_children(element, "summary")[:1]
        elif tag in LISTS:
            self._item_step = (
                0 if tag != "ol" else -1 if "reversed" in attributes else 1
            )
            start = _get_int_attribute(
                element,
                "start",
                len(_find_children(element, "li")) if self._item_step < 0 else 1,
            )
            self._item_number, style = start - self._item_step, style._replace(
                in_list=True
            )
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        for child in children:
            if not isinstance(child, str):
                yield self.add(child, style)
            elif not style.visible:
                self._space_due = True
            else:
                self._add_text(child, style.preformatted)
        if tag in LISTS:
            self._item_number, self._item_step = outer_list_state

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                if index:
                    self._break_line()
                self._write(line)
        elif text := _SPACE_TO_COLLAPSE.sub(" ", text):
            self._space_due |= text[0] == " "
            self._write(text.strip(" "))
            self._space_due |= text[-1] == " "

    def _add_table(self, table: Element, style: _InheritedStyle) -> Visit:
        rows, visible_rows, has_header = [], [], False
        # Active rowspans, ordered right to left, as (start column, end column, end row). Ends are exclusive.
        rowspans: list[tuple[int, int, int]] = []
        yield self._find_parts(table, style, {"tr"}, visible_rows)
        for row_index, row in enumerate(visible_rows):
            cells, visible_cells, column = [], [], 0
            rowspans = sorted(
                (span for span in rowspans if span[2] > row_index), reverse=True
            )
            remaining_spans = rowspans.copy()
            yield self._find_parts(*row, CELLS, visible_cells)
            for cell, cell_style in visible_cells:
                while remaining_spans and remaining_spans[-1][0] <= column:
                    column = max(column, remaining_spans.pop()[1])
                builder = _PageBuilder(self._max_cell_width)
                end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
                yield builder.add(cell, cell_style)
                cells.append(Cell(column, end, builder.finish()))
                rowspans.append(
                    (
                        column,
                        end,
                        row_index
                        + (_get_int_attribute(cell, "rowspan", 1) or len(visible_rows)),
                    )
                )
                column = end
                has_header = has_header or cell.tag == "th"
            rows.append(cells)
        if table.attributes.get("role") in ("presentation", "none") or not (
            has_header or _is_data_table(rows)
        ):
            boxes = [stack_vertically(cell.content) for cells in rows for cell in cells]
        else:
            boxes = [align_columns(rows, self._max_cell_width)]
        self._end_line()
        for box in boxes:
            if box.height:
                self._lines.append(indent_box(self._begin_line(), box))
                self._margin_due = True

    def _find_parts(
        self, parent: Element, inherited: _InheritedStyle, tags: Set[str], results: list
    ) -> Visit:
        """Collect visible rows or cells with their styles. Captions and other content are rendered above the table."""
        section_order = {"thead": -1, "tfoot": 1}
        for child in sorted(
            parent.children,
            key=lambda child: section_order.get(getattr(child, "tag", ""), 0),
        ):
            if isinstance(child, str) or not (
                child.tag in tags or child.tag in ROW_GROUPS
            ):
                yield self._add_content(Element("span", {}, [child]), inherited)
                continue
            display, style = _compute_style(child, inherited)
            if display != "none" and child.tag in tags:
                results.append((child, style))
            elif display != "none":
                yield self._find_parts(child, style, tags, results)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            self._line = [self._begin_line()]
        elif self._space_due:
            self._line.append(" ")
        self._line.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._space_due = self._margin_due = False

    def _begin_line(self) -> str:
        """Emit a blank line for any pending margin, then consume and return the line prefix."""
        if self._margin_due and self._lines and self._lines[-1]:
            self._lines.append("")
        prefix, self._lead = self._lead, self._indent
        return prefix

    def _break_line(self) -> None:
        self._lines.append("".join(self._line).rstrip(" "))
        self._line = []

    def _end_line(self, margin: bool = False) -> None:
        if self._line:
            self._break_line()
        self._margin_due |= margin


def _compute_style(
    element: Element, inherited: _InheritedStyle
) -> tuple[str, _InheritedStyle]:
    """Return an element's CSS ``display`` value and the style that its children inherit."""
    tag, attributes, _ = element
    if tag in _NON_RENDERED_TAGS:
        return "none", inherited
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = (
        "none" if is_hidden else "block" if tag in _LINE_BREAKING_TAGS else "inline"
    )
    style = (
        inherited._replace(preformatted=True)
        if tag in _PREFORMATTED_TAGS
        else inherited
    )
    # Ignore CSS on `html` and `body`: a page that hides its whole body does so only until a script has run.
    for name, value in (
        inherited.sheet.properties(element).items()
        if tag not in ("html", "body")
        else ()
    ):
        if name == "display":
            display = value
        elif name == "visibility" and value in ("visible", "hidden", "collapse"):
            style = style._replace(visible=value == "visible")
        elif name == "white-space":
            style = style._replace(
                preformatted=value.startswith(("pre", "break-spaces"))
            )
    return display, style


def _is_data_table(rows: list[list[Cell]]) -> bool:
    """Return whether all cells contain only plain lines, or at least two rows have multiple non-empty cells."""
    is_plain = all(
        line and isinstance(line, str)
        for cells in rows
        for cell in cells
        for line in cell.content
    )
    return (
        is_plain
        or sum(sum(bool(cell.content) for cell in cells) > 1 for cells in rows) > 1
    )


def _find_children(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
