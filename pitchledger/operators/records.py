"""Build the 26-column player record from squad rows and detail pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType

from pitchledger.config import ScrapeSettings
from pitchledger.functions import cleaning, urls
from pitchledger.operators.extract import DETAIL_COLUMNS
from pitchledger.operators.grouping import first_per_group
from pitchledger.schemas import (
    DETAIL_DEFAULTS,
    LISTING_ORDER,
    PLAYER_RECORD,
    RECORD_COLUMNS,
)


def market_values(squad_rows: DataFrame) -> DataFrame:
    """Parse every market-value cell into whole euros."""
    value_eur = cleaning.clean_money(col("value_text")).alias("market_value_eur")
    return squad_rows.where("value_text IS NOT NULL").select(
        "url", "row_pos", "value_text", value_eur
    )


def filter_valid_squad_rows(squad_rows: DataFrame) -> DataFrame:
    """Keep player rows, which have a linked name, an age and a value cell. Layout rows lack these."""
    has_age = cleaning.extract_age_text(col("age_text")) != ""
    return squad_rows.where(
        "player_name != '' AND href IS NOT NULL AND value_text IS NOT NULL"
    ).where(has_age)


def squad_listings(
    squad_rows: DataFrame,
    clubs: DataFrame,
    settings: ScrapeSettings,
    *extra_columns: str,
) -> DataFrame:
    """Return typed player listings for the target ``clubs``, plus any ``extra_columns``. Names are not deduplicated."""
    return (
        filter_valid_squad_rows(squad_rows)
        .join(clubs, "url")
        .select(
            *LISTING_ORDER,
            "club_name",
            "player_name",
            cleaning.clean_position(col("position_text"), col("player_name")).alias(
                "main_position"
            ),
            cleaning.clean_age(col("age_text")).alias("age"),
            cleaning.clean_money(col("value_text")).alias("market_value_eur"),
            urls.profile_url(col("href"), settings).alias("profile_url"),
            *extra_columns,
        )
    )


def with_detail_urls(listings: DataFrame) -> DataFrame:
    """Explode each ``profile_url`` into four rows, with the ``kind`` and ``url`` of each detail page."""
    pages = [
        struct(
            lit(kind).alias("kind"),
            urls.detail_url(col("profile_url"), kind).alias("url"),
        )
        for kind in urls.DETAIL_KINDS
    ]
    return listings.select("*", inline(array(*pages)))


def required_detail_pages(listings: DataFrame) -> DataFrame:
    """Return the distinct detail pages that a crawl must fetch for the listed players."""
    return with_detail_urls(listings.select("profile_url").distinct())


def dedupe_players(
    records: DataFrame, key: Sequence[str] = ("player_name",)
) -> DataFrame:
    """Keep the first record per ``key``, by club and then squad order. By default, same-name players are duplicates."""
    return first_per_group(records, key, LISTING_ORDER)


def assemble_records(listings: DataFrame, digests: DataFrame) -> DataFrame:
    """Enrich listings (one per player name) with the ``extract.page_digests`` of their four detail pages.

    A missing page yields default values and never drops the player. If the profile page did not load, the other
    pages are ignored too. No page provides a salary, so it always gets the default.
    """
    listing_columns = [name for name in RECORD_COLUMNS if name not in DETAIL_DEFAULTS]
    expected_pages = with_detail_urls(
        listings.select(*listing_columns)
    ).withColumnRenamed("kind", "wanted")
    is_source = {
        kind: f"wanted = '{kind}' AND kind = wanted" for kind in DETAIL_COLUMNS
    }
    is_source[urls.PROFILE] = f"wanted = '{urls.PROFILE}' AND loaded"
    detail_exprs = (
        expr(
            f"if(any({is_source[urls.PROFILE]}), max({name}) FILTER (WHERE {is_source[kind]}), NULL) AS {name}"
        )
        for kind, names in DETAIL_COLUMNS.items()
        for name in names
    )
    records = (
        expected_pages.join(digests, "url", "left")
        .groupBy(*listing_columns)
        .agg(*detail_exprs)
    )
    return fill_defaults(
        records.selectExpr("*", "bigint(NULL) AS salary_eur")
    ).selectExpr(*RECORD_COLUMNS)


def fill_defaults(records: DataFrame) -> DataFrame:
    """Replace nulls in the 20 detail columns with their default values."""
    return records.fillna(
        {name: value for name, value in DETAIL_DEFAULTS.items() if value is not None}
    )


def conform_records(records: DataFrame) -> DataFrame:
    """Cast the 26 record columns to their schema types. NaN, which pandas writes for a missing number, becomes null."""
    float_columns = {
        field.name
        for field in records.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    exprs = {
        name: f"nanvl({name}, NULL)" if name in float_columns else name
        for name in RECORD_COLUMNS
    }
    return records.selectExpr(
        *(
            f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in PLAYER_RECORD
        )
    )
