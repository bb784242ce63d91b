"""Extract typed tables from the page fetch log, using only the latest fetch of each URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.config import HomeClub, ScrapeSettings, Season
from pitchledger.functions import page_fields, urls
from pitchledger.operators.pages import FETCH_ORDER, current_pages, page_contents
from pitchledger.schemas import SEASON_COUNTS

# Player record columns extracted from each kind of detail page.
DETAIL_COLUMNS = {
    urls.PROFILE: (*page_fields.PROFILE_LABELS, "other_positions"),
    urls.PERFORMANCE: SEASON_COUNTS,
    urls.INJURIES: ("injuries", "last_injury", "last_injury_days"),
    urls.TRANSFERS: ("is_academy", "previous_club"),
}


def page_digests(pages: DataFrame, settings: ScrapeSettings) -> DataFrame:
    """Extract all player record fields from the latest fetch of each URL, in a single pass over the HTML.

    Each row has the fetch metadata, ``kind``, ``loaded``, ``squad_rows`` and all ``DETAIL_COLUMNS``. A detail column
    holds its default unless the page is of the matching kind and provides a value.
    """
    return current_pages(fetch_digests(pages, settings))


def fetch_digests(pages: DataFrame, settings: ScrapeSettings) -> DataFrame:
    """Like ``page_digests``, but some outdated fetches may remain. Needs no shuffle, so it supports streaming."""
    contents = _with_totals(
        _with_profile(page_contents(pages, *urls.KINDS, keep_others=True))
    )
    contents = _with_origin(
        _with_injury_summary(contents, settings.season), settings.home
    )
    detail_columns = (name for names in DETAIL_COLUMNS.values() for name in names)
    return contents.select(
        "url", *FETCH_ORDER, "kind", "loaded", "content.squad_rows", *detail_columns
    )


def crawl_digests(pages: DataFrame) -> DataFrame:
    """Return ``page_digests`` without the detail columns, parsing only the squad pages."""
    contents = page_contents(pages, urls.SQUAD, keep_others=True)
    return current_pages(
        contents.select("url", *FETCH_ORDER, "loaded", "content.squad_rows")
    )


def digest_squad_rows(digests: DataFrame) -> DataFrame:
    """Explode the ``squad_rows`` array of already parsed pages into one row per squad table row."""
    exploded = digests.selectExpr("url", "posexplode(squad_rows) AS (row_pos, cells)")
    return exploded.selectExpr("url", "bigint(row_pos) AS row_pos", "cells.*")


def squad_rows(pages: DataFrame) -> DataFrame:
    """Extract the raw name, link, position, age and value of each squad table row, numbered per page."""
    squads = page_contents(pages, urls.SQUAD).select(
        "url", *FETCH_ORDER, "content.squad_rows"
    )
    return digest_squad_rows(current_pages(squads))


def profiles(pages: DataFrame) -> DataFrame:
    """Extract height, preferred foot, contract end and agency from each loaded profile page."""
    return _select_loaded_pages(
        _with_profile(page_contents(pages, urls.PROFILE)),
        list(page_fields.PROFILE_LABELS),
    )


def other_positions(pages: DataFrame) -> DataFrame:
    """Extract the secondary positions from each loaded profile page."""
    return _select_loaded_pages(
        _with_profile(page_contents(pages, urls.PROFILE)), ["other_positions"]
    )


def season_totals(pages: DataFrame) -> DataFrame:
    """Extract the nine season counts from each loaded performance page (goalkeeper or outfield layout)."""
    return _select_loaded_pages(
        _with_totals(page_contents(pages, urls.PERFORMANCE)), SEASON_COUNTS
    )


def injuries(pages: DataFrame) -> DataFrame:
    """Return one row per injury on the loaded injury pages, with its season and days out."""
    return _select_loaded_pages(
        _with_injuries(page_contents(pages, urls.INJURIES)), ["inline(listed_injuries)"]
    )


def injury_summaries(pages: DataFrame, season: Season) -> DataFrame:
    """Summarize each loaded injury page: the injuries in ``season`` and the latest injury in any season."""
    summaries = _with_injury_summary(page_contents(pages, urls.INJURIES), season)
    return _select_loaded_pages(summaries, DETAIL_COLUMNS[urls.INJURIES])


def transfers(pages: DataFrame) -> DataFrame:
    """Return one row per club-to-club transfer on the transfer pages."""
    return current_pages(_with_moves(page_contents(pages, urls.TRANSFERS))).selectExpr(
        "url", "inline(moves)"
    )


def origins(pages: DataFrame, home: HomeClub) -> DataFrame:
    """Derive from each transfer page where the player joined the home club from: its academy or a previous club."""
    classified = _with_origin(page_contents(pages, urls.TRANSFERS), home)
    return current_pages(classified).select("url", *DETAIL_COLUMNS[urls.TRANSFERS])


def _select_loaded_pages(contents: DataFrame, columns: Sequence[str]) -> DataFrame:
    return current_pages(contents).filter("loaded").selectExpr("url", *columns)


def _with_profile(contents: DataFrame) -> DataFrame:
    contents = contents.withColumn(
        "profile", page_fields.parse_profile_entries(col("content.labelled_values"))
    )
    positions = page_fields.other_positions(col("content.definitions"))
    return contents.withColumns(page_fields.profile_fields(col("profile")) | positions)


def _with_totals(contents: DataFrame) -> DataFrame:
    contents = contents.withColumn(
        "counts", page_fields.parse_total_rows(col("content.total_rows"))
    )
    return contents.withColumns(page_fields.season_totals(col("counts")))


def _with_injuries(contents: DataFrame) -> DataFrame:
    return contents.withColumn(
        "listed_injuries", page_fields.parse_injuries(col("content.injury_rows"))
    )


def _with_injury_summary(contents: DataFrame, season: Season) -> DataFrame:
    return _with_injuries(contents).withColumns(
        page_fields.injury_summary(col("listed_injuries"), season)
    )


def _with_moves(contents: DataFrame) -> DataFrame:
    return contents.withColumn(
        "moves", page_fields.parse_transfers(col("content.history_rows"))
    )


def _with_origin(contents: DataFrame, home: HomeClub) -> DataFrame:
    return _with_moves(contents).withColumns(
        page_fields.player_origin(col("moves"), home)
    )
