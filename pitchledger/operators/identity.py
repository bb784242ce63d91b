"""Player entity resolution: detect one player under several names, or several players sharing a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct

from pitchledger.operators.graph import connected_components
from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize


def identity_groups(records: DataFrame) -> DataFrame:
    """Assign each distinct (name, profile URL) pair to a group, linking pairs transitively by shared name or URL.

    Each group is identified by its smallest URL and includes its distinct name and URL counts.
    """
    pairs = materialize(
        records.select("player_name", "profile_url").distinct(), "pairs"
    )
    # Link each name's URLs to its smallest URL, so only the few names with multiple URLs produce edges.
    name_summary = pairs.groupBy("player_name").agg(
        F.min("profile_url").alias("right"), count("*").alias("urls")
    )
    edges = attach_summary(
        pairs, name_summary.filter("urls > 1"), ["player_name"], size="urls"
    )
    components = connected_components(edges.selectExpr("profile_url AS left", "right"))
    labelled_pairs = pairs.join(
        components.withColumnRenamed("node", "profile_url"), "profile_url", "left"
    ).withColumn("component", coalesce("component", "profile_url"))
    group_summary = labelled_pairs.groupBy("component").agg(
        F.min("profile_url").alias("group_url"),
        count_distinct("player_name").alias("group_names"),
        count_distinct("profile_url").alias("group_urls"),
        count("*").alias("pairs"),
    )
    grouped_pairs = attach_summary(
        labelled_pairs, group_summary, ["component"], size="pairs"
    )
    return grouped_pairs.select(
        "player_name", "profile_url", "group_url", "group_names", "group_urls"
    )
