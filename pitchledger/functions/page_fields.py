"""Parse raw page text into typed columns.

Most page types are parsed in two steps: one function turns a field of ``layouts.CONTENT_TYPE`` into a typed array,
and a second extracts record columns from it. Spark does not eliminate common subexpressions that contain lambdas, so
project the array as an intermediate column between the two steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    get,
    isnull,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_values,
    nvl2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from pitchledger.config import HomeClub, Season
from pitchledger.functions.cleaning import (
    clean_contract_end,
    clean_count,
    clean_days_out,
    clean_height,
)
from pitchledger.functions.text import contains_any
from pitchledger.schemas import DETAIL_DEFAULTS, SEASON_COUNTS

# Terms used on the source pages. A profile label maps to the first field with a matching term.
PROFILE_LABELS = {
    "height_cm": ("altura:",),
    "foot": ("pie:",),
    "contract_end": ("contrato hasta:",),
    "agency": ("agente:", "representación:"),
}
OTHER_POSITION_TERMS = ("Otras posiciones", "Posición secundaria")
NO_INJURY_TERMS = ("sin lesiones", "no hay datos")
LOAN_RETURN_TERMS = ("fin de cesión", "end of loan")
CLUB_LINK_PATTERN = "/verein/|/vereins/"
ACADEMY_ORIGIN = "Canterano"

# Cell indices of a totals row, in parse order; -1 is the last cell, and None marks a count the layout lacks.
OUTFIELD_CELLS = {
    "appearances": 2,
    "goals": 3,
    "minutes_played": -1,
    "assists": 4,
    "yellow_cards": 5,
    "second_yellows": 6,
    "red_cards": 7,
    "goals_conceded": None,
    "clean_sheets": None,
}
GOALKEEPER_CELLS = {
    "appearances": 2,
    "goals": 3,
    "minutes_played": -1,
    "yellow_cards": 4,
    "second_yellows": 5,
    "red_cards": 6,
    "goals_conceded": 7,
    "clean_sheets": 8,
    "assists": None,
}
GOALKEEPER_ROW_WIDTH = 10
INJURY_ROW_WIDTH = 5


def with_defaults(**fields: Column) -> dict[str, Column]:
    """Fill nulls in the given detail columns with their default values."""
    return {
        name: coalesce(value, lit(DETAIL_DEFAULTS[name]))
        for name, value in fields.items()
    }


def _first_match(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(items, predicate), 0)


def _last(items: Column) -> Column:
    return try_element_at(items, lit(-1))


def _get_field_values(entries: Column, name: str) -> Column:
    return F.filter(entries, lambda entry: entry["name"] == name)["value"]


def parse_profile_entries(labelled_values: Column) -> Column:
    """Map labels to field names and return an array of ``(name, value)``. Unrecognised labels get a null name."""

    def parse_entry(entry: Column) -> Column:
        label = entry["label"]
        name = coalesce(
            *(
                when(contains_any(label, terms), name)
                for name, terms in PROFILE_LABELS.items()
            )
        )
        return struct(name.alias("name"), entry["value"].alias("value"))

    return transform(labelled_values, parse_entry)


def profile_fields(entries: Column) -> dict[str, Column]:
    """Extract height, foot, contract end and agency. If a label repeats, use its last valid value."""
    heights = array_compact(
        transform(_get_field_values(entries, "height_cm"), clean_height)
    )
    dates = F.filter(
        _get_field_values(entries, "contract_end"),
        lambda text: size(split(text, "/")) == 3,
    )
    return with_defaults(
        height_cm=_last(heights),
        foot=_last(_get_field_values(entries, "foot")),
        contract_end=_last(transform(dates, clean_contract_end)),
        agency=_last(_get_field_values(entries, "agency")),
    )


def other_positions(definitions: Column) -> dict[str, Column]:
    """Extract the positions listed under the first secondary-positions heading."""
    entry = _first_match(
        definitions,
        lambda definition: contains_any(definition["term"], OTHER_POSITION_TERMS),
    )
    return with_defaults(other_positions=array_join(entry["pieces"], ", "))


def parse_total_rows(total_rows: Column) -> Column:
    """Parse each totals row into a map of counts, stopping at the row's first invalid or missing cell."""

    def apply_layout(counts: Column, layout: dict[str, int | None]) -> Column:
        positions = lit(
            [idx if idx is None or idx < 0 else idx + 1 for idx in layout.values()]
        )
        values = transform(
            positions, lambda pos: nvl2(pos, try_element_at(counts, pos), lit(0))
        )
        return map_from_arrays(lit(list(layout)), values)

    def parse_row(counts: Column) -> Column:
        goalkeeper = apply_layout(counts, GOALKEEPER_CELLS)
        outfield = apply_layout(counts, OUTFIELD_CELLS)
        return when(size(counts) >= GOALKEEPER_ROW_WIDTH, goalkeeper).otherwise(
            outfield
        )

    def truncate_at_first_null(row: Column) -> Column:
        null_pos = array_position(
            transform(map_values(row), lambda value: isnull(value)), True
        )
        return when(null_pos == 0, row).otherwise(
            map_from_entries(F.slice(map_entries(row), 1, null_pos - 1))
        )

    counts = transform(total_rows, lambda cells: transform(cells, clean_count))
    return transform(transform(counts, parse_row), truncate_at_first_null)


def season_totals(parsed_rows: Column) -> dict[str, Column]:
    """Extract the nine season counts. Each uses its last non-null value, so later tables override earlier ones."""

    def last_non_null(name: str) -> Column:
        return _last(array_compact(transform(parsed_rows, lambda row: row[name])))

    return with_defaults(**{name: last_non_null(name) for name in SEASON_COUNTS})


def parse_injuries(injury_rows: Column) -> Column:
    """Parse injuries into an array of ``(row_pos, season_text, injury, days_out)`` in page order (newest first)."""

    def parse_row(row: Column, index: Column) -> Column:
        cells = row["cells"]
        second_cell, third_cell = (
            array_join(get(cells, cell_idx), " ") for cell_idx in (1, 2)
        )
        longer_text = when(
            length(second_cell) > length(third_cell), second_cell
        ).otherwise(third_cell)
        is_placeholder = (size(injury_rows) == 1) & contains_any(
            row["text"], NO_INJURY_TERMS
        )
        injury = struct(
            index.cast("bigint").alias("row_pos"),
            array_join(get(cells, 0), "").alias("season_text"),
            coalesce(row["main_text"], longer_text).alias("injury"),
            clean_days_out(
                transform(cells, lambda text_nodes: array_join(text_nodes, ""))
            ).alias("days_out"),
        )
        return when((size(cells) >= INJURY_ROW_WIDTH) & ~is_placeholder, injury)

    return array_compact(transform(injury_rows, parse_row))


def injury_summary(injuries: Column, season: Season) -> dict[str, Column]:
    """Return the injury count for ``season`` and the latest (first listed) injury from any season."""
    season_injuries = F.filter(
        injuries, lambda row: row["season_text"].contains(season.short_label)
    )
    latest = get(injuries, 0)
    return with_defaults(
        injuries=array_size(season_injuries).cast("bigint"),
        last_injury=latest["injury"],
        last_injury_days=latest["days_out"],
    )


def parse_transfers(history_rows: Column) -> Column:
    """Parse rows that link at least two named clubs into an array of ``(row_pos, from_club, to_club, row_text)``."""

    def parse_row(row: Column, index: Column) -> Column:
        clubs = F.filter(
            row["links"],
            lambda link: (link["text"] != "") & link["href"].rlike(CLUB_LINK_PATTERN),
        )
        return struct(
            index.cast("bigint").alias("row_pos"),
            get(clubs, 0)["text"].alias("from_club"),
            get(clubs, 1)["text"].alias("to_club"),
            row["text"].alias("row_text"),
        )

    return F.filter(
        transform(history_rows, parse_row),
        lambda transfer: transfer["to_club"].isNotNull(),
    )


def is_loan_return(row_text: Column) -> Column:
    return contains_any(row_text, LOAN_RETURN_TERMS)


def is_arrival(to_club: Column, row_text: Column, home_club: HomeClub) -> Column:
    """Check whether a transfer is to the home club. Includes incoming loans but excludes loan returns."""
    return contains_any(to_club, home_club.arrival_terms) & ~is_loan_return(row_text)


def player_origin(transfers: Column, home_club: HomeClub) -> dict[str, Column]:
    """Derive the player's origin (academy, another club or unknown) from the first arrival listed on the page."""
    arrival = _first_match(
        transfers,
        lambda transfer: is_arrival(
            transfer["to_club"], transfer["row_text"], home_club
        ),
    )
    from_academy = contains_any(arrival["from_club"], home_club.academy_terms)
    return with_defaults(
        is_academy=from_academy,
        previous_club=when(from_academy, ACADEMY_ORIGIN).otherwise(
            arrival["from_club"]
        ),
    )
