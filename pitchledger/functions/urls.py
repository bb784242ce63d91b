"""Build and classify site URLs of the form ``<site>/<slug>/<kind>/...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from pitchledger.config import ScrapeSettings

# URL path segments that identify the five page kinds.
SQUAD = "startseite"
PROFILE = "profil"
PERFORMANCE = "leistungsdaten"
INJURIES = "verletzungen"
TRANSFERS = "transfers"

DETAIL_KINDS = (PROFILE, PERFORMANCE, INJURIES, TRANSFERS)
KINDS = (SQUAD, *DETAIL_KINDS)
_SEASON_VIEW = "/plus/0"


def page_kind(url: Column) -> Column:
    """Return the URL's second path segment if it is a known page kind, otherwise ``other``."""
    segment = regexp_extract(
        url, r"\A(?:[^:/?#]+:)?+(?://[^/?#]*)?+/[^/?#]*/([^/?#]*)", 1
    )
    return when(segment.isin(*KINDS), segment).otherwise("other")


def profile_url(href: Column, settings: ScrapeSettings) -> Column:
    """Build the season-view URL of the profile linked from a squad row."""
    return concat(
        lit(settings.site),
        href,
        lit(f"{_SEASON_VIEW}?saison={settings.season.start_year}"),
    )


def detail_url(player_profile_url: Column, kind: str) -> Column:
    """Derive a detail page URL from a profile URL. Transfer history covers all seasons, so it has no season view."""
    url = replace(player_profile_url, lit(f"/{PROFILE}/"), lit(f"/{kind}/"))
    return substring_index(url, _SEASON_VIEW, 1) if kind == TRANSFERS else url
