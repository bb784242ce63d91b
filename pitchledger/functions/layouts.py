"""HTML extractors for each page type.

These functions run inside Spark tasks and only extract raw text from a single page. The text is then parsed by the
Spark expressions in ``page_fields`` and ``cleaning``.
"""

from __future__ import annotations

import pyarrow as pa

from pitchledger.functions.markup import Element, pair_with_next_sibling

# CSS classes, tags and keywords used to locate data in the site's markup.
LOADED_CLASS = "data-header"
DATA_TABLE_CLASS = "items"
MAIN_CELL_CLASS = "hauptlink"
POSITION_CELL_CLASS = "posrela"
VALUE_CELL_CLASSES = ("rechts", "hauptlink")
LABEL_CLASS = "info-table__content--regular"
VALUE_CLASS = "info-table__content--bold"
TRANSFER_WIDGET_TAG = "tm-player-transfer-history"
TOTAL_WORD = "total"
SEASON_WORD = "temporada"
AGE_CELL = 5

_TEXTS = pa.list_(pa.string())


def _row_list_type(*texts: str, **others: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct({**dict.fromkeys(texts, pa.string()), **others}))


CONTENT_TYPE = pa.struct(
    {
        "squad_rows": _row_list_type(
            "player_name", "href", "position_text", "age_text", "value_text"
        ),
        "labelled_values": _row_list_type("label", "value"),
        "definitions": _row_list_type("term", pieces=_TEXTS),
        "total_rows": pa.list_(_TEXTS),
        "injury_rows": _row_list_type("text", "main_text", cells=pa.list_(_TEXTS)),
        "history_rows": _row_list_type("text", links=_row_list_type("href", "text")),
    }
)


def squad_content(page: Element) -> dict:
    """Extract the cells of every body row in the data tables. Nested rows are included exactly once."""
    bodies = [
        body
        for table in page.find_all("table", DATA_TABLE_CLASS)
        for body in table.find_all("tbody")
    ]
    rows = {row.position: row for body in bodies for row in body.find_all("tr")}
    return {"squad_rows": [_extract_squad_cells(row) for row in rows.values()]}


def _extract_squad_cells(row: Element) -> tuple:
    link = next(
        (
            link
            for cell in row.find_all("td", MAIN_CELL_CLASS)
            for link in cell.find_all("a")
        ),
        None,
    )
    position_cell = row.find("td", POSITION_CELL_CLASS)
    value_cell = row.find("td", *VALUE_CELL_CLASSES)
    cells = row.find_all("td")
    return (
        link and link.text,
        link and link.attribute("href"),
        position_cell and " ".join(position_cell.spaced_text.split()),
        cells[AGE_CELL].text if len(cells) > AGE_CELL else None,
        value_cell and value_cell.text,
    )


def profile_content(page: Element) -> dict:
    """Extract the label/value span pairs and the definition lists of playing positions."""
    label_pairs = pair_with_next_sibling(
        page.find_all("span", LABEL_CLASS), page.find_all("span", VALUE_CLASS)
    )
    definition_pairs = pair_with_next_sibling(page.find_all("dt"), page.find_all("dd"))
    return {
        "labelled_values": [
            (label.packed_text, value.packed_text)
            for label, value in label_pairs
            if value
        ],
        "definitions": [
            (term.text, description and description.pieces)
            for term, description in definition_pairs
        ],
    }


def performance_content(page: Element) -> dict:
    """Extract the cells of the first total row in each data table."""
    total_rows = (
        next(
            (
                row
                for row in table.find_all("tr")
                if TOTAL_WORD in row.spaced_text.lower()
            ),
            None,
        )
        for table in page.find_all("table", DATA_TABLE_CLASS)
    )
    rows = (
        sorted(row.find_all("td") + row.find_all("th"), key=lambda cell: cell.position)
        for row in total_rows
        if row
    )
    return {"total_rows": [[cell.text for cell in cells] for cells in rows]}


def injury_content(page: Element) -> dict:
    """Extract the rows from the first ``tbody`` of the first data table."""
    table = page.find("table", DATA_TABLE_CLASS)
    body = table and table.find("tbody")
    return {
        "injury_rows": (
            [_extract_injury_cells(row) for row in body.find_all("tr")] if body else []
        )
    }


def _extract_injury_cells(row: Element) -> tuple:
    main_cell = row.find("td", MAIN_CELL_CLASS)
    return (
        row.text,
        main_cell and main_cell.spaced_text,
        [cell.pieces for cell in row.find_all("td")],
    )


def transfer_content(page: Element) -> dict:
    """Extract the transfer widget's rows, falling back to the plain history table if the widget had not loaded."""
    history = page.find(TRANSFER_WIDGET_TAG)
    if not (history and history.find("a")):
        history = next(
            (
                table
                for table in page.find_all("table")
                if SEASON_WORD in table.text.lower()
            ),
            None,
        )
    rows = (
        sorted(
            history.find_all("section") + history.find_all("tr"),
            key=lambda row: row.position,
        )
        if history
        else []
    )
    return {
        "history_rows": [
            (
                row.spaced_text,
                [
                    (link.attribute("href"), link.packed_text)
                    for link in row.find_all("a")
                ],
            )
            for row in rows
        ]
    }
