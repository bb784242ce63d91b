"""Streaming jobs that process page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    expr,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.config import ScrapeSettings
from pitchledger.functions.urls import DETAIL_KINDS, SQUAD, detail_url, page_kind
from pitchledger.operators import extract, records
from pitchledger.operators.grouping import first_per_group
from pitchledger.operators.pages import FETCH_ORDER, is_loaded, page_contents
from pitchledger.schemas import PLAYER_RECORD
from pitchledger.sources.scratch import checkpoint
from pitchledger.sources.snapshots import Snapshot
from pitchledger.streaming.runner import (
    publish_batches,
    publish_aggregates,
    with_batch_timestamp,
)


def follow_current_pages(
    fetches: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest fetch of each URL, including its HTML, into the ``current_pages`` table.

    The state store holds only the timestamp and ID of each latest fetch. If that fetch came from an earlier batch, it
    is ranked against this batch's fetches as a row without HTML, and the URL is written only if a new fetch ranks first.
    """
    sort_key = struct(*FETCH_ORDER, expr("-batch AS earliness"))
    latest_fetches = (
        with_batch_timestamp(fetches)
        .groupBy("url")
        .agg(F.max(sort_key).alias("latest"))
    )
    prior_fetches = (
        with_batch_timestamp(latest_fetches)
        .filter("latest.earliness != -batch")
        .select("url", "latest.*")
    )

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        latest_df = first_per_group(
            batch_df,
            ["url"],
            [desc_nulls_last(name) for name in (*FETCH_ORDER, "earliness")],
        )
        return snapshot.append("current_pages", latest_df.filter("earliness IS NULL"))

    snapshot = Snapshot.open(fetches.sparkSession, location).declare(
        "current_pages", fetches.schema, key=["url"]
    )
    return publish_batches(
        fetches.unionByName(prior_fetches, allowMissingColumns=True),
        snapshot,
        "current_pages",
        apply_batch,
        every,
    )


def follow_blocked_fetches(
    fetches: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain fetch counts and the block rate per UTC hour and page kind in the ``blocked_fetches`` table."""
    # Avoid `date_trunc`, which truncates in the session time zone rather than UTC.
    hour_start = expr(
        "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600))"
    )
    outcomes = fetches.select(
        "fetch_id",
        hour_start.alias("hour_start"),
        page_kind(col("url")).alias("kind"),
        is_loaded(col("html")).alias("loaded"),
    )
    hourly_stats = (
        outcomes.dropDuplicates(["fetch_id"])
        .groupBy("hour_start", "kind")
        .agg(count("*").alias("fetches"), expr("count_if(NOT loaded) AS blocked"))
        .withColumn("blocked_share", expr("blocked / fetches"))
    )
    return publish_aggregates(
        hourly_stats, location, "blocked_fetches", ["hour_start", "kind"], every
    )


def start_player_records_stream(
    fetches: DataFrame,
    clubs: DataFrame,
    location: str,
    settings: ScrapeSettings = ScrapeSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Keep the ``player_records`` table equal to a full scrape of all pages so far, regardless of arrival order.

    Each batch rebuilds the players that have ever depended on a changed page, using the digests of all pages they have
    ever depended on. Three chained aggregations hold this state: player names per URL, URLs per player name, and the
    digest per URL. Each one updates the keys that the next must emit. No stored table is read.
    """

    def extract_listings(digests: DataFrame) -> DataFrame:
        return records.squad_listings(
            extract.digest_squad_rows(digests), clubs, settings, "url"
        )

    def union_and_group(
        left_df: DataFrame, right_df: DataFrame, key: str
    ) -> GroupedData:
        return left_df.unionByName(right_df, allowMissingColumns=True).groupBy(key)

    detail_urls = (detail_url(col("profile_url"), kind) for kind in DETAIL_KINDS)
    listings = extract_listings(
        page_contents(fetches, SQUAD).select("url", "content.squad_rows")
    )
    dependencies = listings.select(
        "player_name", explode(array("url", *detail_urls)).alias("url")
    )
    player_names = collect_set("player_name")
    dependencies = union_and_group(dependencies, fetches.select("url"), "url").agg(
        explode(player_names).alias("player_name")
    )
    dependencies = dependencies.groupBy("player_name").agg(
        explode(collect_set("url")).alias("url")
    )
    digests = with_batch_timestamp(extract.fetch_digests(fetches, settings))
    digest = struct(
        *FETCH_ORDER,
        expr("-batch AS earliness"),
        *digests.drop(*FETCH_ORDER, "batch").columns,
    )
    url_states = union_and_group(
        dependencies, digests.select("url", digest.alias("digest")), "url"
    )
    url_states = url_states.agg(
        F.max("digest").alias("digest"), player_names.alias("names")
    ).filter("digest IS NOT NULL")

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        pages = checkpoint(
            batch_df.selectExpr(
                "digest.*", "if(digest.earliness = -batch, names, NULL) AS concerned"
            )
        )
        affected_players = pages.select(
            explode("concerned").alias("player_name")
        ).distinct()
        players = records.dedupe_players(extract_listings(pages)).join(
            affected_players, "player_name", "left_semi"
        )
        return snapshot.append(
            "player_records",
            records.assemble_records(players, pages),
            withdraw=affected_players,
        )

    snapshot = Snapshot.open(fetches.sparkSession, location).declare(
        "player_records", PLAYER_RECORD, key=["player_name"]
    )
    return publish_batches(
        with_batch_timestamp(url_states), snapshot, "player_records", apply_batch, every
    )
