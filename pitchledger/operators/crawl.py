"""Coverage and parsing checks for a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from pitchledger.config import ScrapeSettings
from pitchledger.functions import cleaning, urls
from pitchledger.operators.extract import crawl_digests, digest_squad_rows
from pitchledger.operators.records import squad_listings, with_detail_urls
from pitchledger.sources.scratch import materialize

_COVERAGE_COLUMNS = {
    urls.PROFILE: "profiles_loaded",
    urls.PERFORMANCE: "performances_loaded",
    urls.INJURIES: "injuries_loaded",
    urls.TRANSFERS: "transfers_loaded",
}


def pages_to_refetch(
    pages: DataFrame, clubs: DataFrame, settings: ScrapeSettings
) -> DataFrame:
    """Return the expected pages that are ``missing`` from the fetch log or whose current version is ``blocked``.

    A squad page is usable if it has at least one table row; a detail page is usable if it loaded.
    """
    digests, detail_pages = _digests_and_detail_pages(pages, clubs, settings)
    expected_pages = (
        detail_pages.select("url", "kind")
        .union(clubs.select("url", lit(urls.SQUAD)))
        .distinct()
    )
    is_usable = f"if(kind = '{urls.SQUAD}', array_size(squad_rows) > 0, loaded)"
    unusable_pages = expected_pages.join(digests, "url", "left").filter(
        f"{is_usable} IS NOT TRUE"
    )
    attempts = pages.groupBy("url").agg(count_distinct("fetch_id").alias("attempts"))
    return unusable_pages.join(attempts, "url", "left").selectExpr(
        "url",
        "kind",
        "if(fetched_at IS NULL, 'missing', 'blocked') AS reason",
        "coalesce(attempts, 0) AS attempts",
        "fetched_at AS last_fetched_at",
    )


def coverage_by_club(
    pages: DataFrame, clubs: DataFrame, settings: ScrapeSettings
) -> DataFrame:
    """Count listed players per target club: in total, with each detail page loaded, and with all four loaded."""
    digests, detail_pages = _digests_and_detail_pages(pages, clubs, settings)
    detail_pages = detail_pages.join(digests.select("url", "loaded"), "url", "left")
    player_coverage = detail_pages.groupBy("club_pos", "row_pos").agg(
        *(
            expr(f"count_if(loaded AND kind = '{kind}') AS {name}")
            for kind, name in _COVERAGE_COLUMNS.items()
        ),
        (count_if("loaded") == len(_COVERAGE_COLUMNS))
        .cast("bigint")
        .alias("complete_players"),
    )
    count_columns = [*_COVERAGE_COLUMNS.values(), "complete_players"]
    totals = player_coverage.groupBy("club_pos").agg(
        count("*").alias("players"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return (
        clubs.select("club_pos", "club_name")
        .join(totals, "club_pos", "left")
        .fillna(0, ["players", *count_columns])
    )


def clubs_without_players(listings: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return the target clubs whose squad page is missing, blocked or lists no players."""
    return clubs.join(listings.select("club_pos").distinct(), "club_pos", "left_anti")


def find_unparseable_cells(squad_rows: DataFrame) -> DataFrame:
    """Find value and age strings that cleaning silently converts to 0 or null, which suggests a site format change."""
    parse_failures = squad_rows.filter(
        "player_name != '' AND value_text IS NOT NULL"
    ).withColumns(
        {
            "value_text": when(
                cleaning.clean_money(col("value_text")) == 0, col("value_text")
            ),
            "age_text": when(
                cleaning.clean_age(col("age_text")).isNull(), col("age_text")
            ),
        }
    )
    return (
        parse_failures.unpivot("url", ["value_text", "age_text"], "field", "raw_text")
        .filter(~col("raw_text").isin(*cleaning.MISSING_VALUE_MARKERS))
        .groupBy("field", "raw_text")
        .agg(count("*").alias("cells"), count_distinct("url").alias("pages"))
    )


def _digests_and_detail_pages(
    pages: DataFrame, clubs: DataFrame, settings: ScrapeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the current page digests and the four detail URLs per listed player, scanning the HTML only once."""
    digests = materialize(crawl_digests(pages), "digests")
    return digests, with_detail_urls(
        squad_listings(digest_squad_rows(digests), clubs, settings)
    )
