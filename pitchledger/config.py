"""User-configurable settings for the season, source site, home club and value model."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Season:
    """A season from July to June. All labels and dates are derived from its start year."""

    start_year: int

    @classmethod
    def parse(cls, label: str) -> Season:
        """Parse a label such as ``2025-2026``."""
        match = re.fullmatch(r"(\d{4})-(\d{4})", label)
        if not match or int(match[2]) != int(match[1]) + 1:
            raise ValueError(f"{label!r} is not a season label such as '2025-2026'")
        return cls(int(match[1]))

    @property
    def label(self) -> str:
        """The label used in the warehouse, such as ``2025-2026``."""
        return f"{self.start_year}-{self.start_year + 1}"

    @property
    def short_label(self) -> str:
        """The label used on injury pages, such as ``25/26``."""
        return f"{self.start_year % 100:02d}/{(self.start_year + 1) % 100:02d}"

    @property
    def first_day(self) -> date:
        return date(self.start_year, 7, 1)

    @property
    def last_day(self) -> date:
        return date(self.start_year + 1, 6, 30)


CURRENT_SEASON = Season(2025)


@dataclass(frozen=True)
class HomeClub:
    """Case-insensitive club name substrings that identify the scouts' own club in a transfer history.

    A transfer is an arrival if its destination contains an arrival term. The player is an academy graduate
    if the origin of that transfer contains an academy term.
    """

    arrival_terms: tuple[str, ...] = ("torvalia", "t. brezalla")
    academy_terms: tuple[str, ...] = ("brezalla", "torvalia", "fútbol base")


@dataclass(frozen=True)
class ScrapeSettings:
    """The season, site and home club that the stored pages were scraped for."""

    season: Season = CURRENT_SEASON
    site: str = "https://futbol.example"
    home: HomeClub = HomeClub()


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of the random forest that estimates market values.

    ``parallel_fits`` is the number of cross-validation forests fitted and cached at once. It does not affect results.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 64
    seed: int = 42
    parallel_fits: int = 3
