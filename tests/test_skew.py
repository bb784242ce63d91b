"""Tests that results stay exact and query plans distribute the work under skewed keys and large dimensions."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pitchledger.config import CURRENT_SEASON
from pitchledger.functions.urls import page_kind
from pitchledger.operators import grouping, merge
from pitchledger.operators.batch_checks import departed_players, resolve_record_keys
from pitchledger.operators.features import FEATURES
from pitchledger.operators.metrics import update_metrics
from pitchledger.operators.similarity import similar_players
from pitchledger.operators.star import facts_with_players, named_facts
from pitchledger.queries import (
    metrics,
    metrics_sql,
    pages,
    records,
    records_sql,
    reports,
    reports_sql,
    valuation,
)
from pitchledger.schemas import MEASURES
from pitchledger.sources.tables import read_table, read_tables
from tests.support.tables import assert_same_rows, run_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
}


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (metrics.refresh_player_metrics, metrics_sql.PLAYER_METRICS),
        (reports.position_percentiles, reports_sql.POSITION_PERCENTILES),
        (records.player_identity_groups, records_sql.IDENTITY_GROUPS),
    ],
    ids=["metrics", "percentiles", "identity"],
)
def test_results_match_sql_when_aggregates_are_too_large_to_broadcast(
    spark, odd_data_dir, sql_settings, monkeypatch, query, sql
):
    sql_settings(NO_BROADCAST)
    monkeypatch.setattr(grouping, "BROADCAST_GROUPS", 4)
    assert_same_rows(query(spark, odd_data_dir), run_sql(odd_data_dir, sql))


def test_attach_summary_keeps_skewed_key_spread_across_partitions(
    spark, sql_settings, monkeypatch
):
    sql_settings(NO_BROADCAST)
    monkeypatch.setattr(grouping, "BROADCAST_GROUPS", 10)
    df = spark.range(0, 9000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, NULL, id DIV 9) AS club"
    )
    joined = grouping.attach_summary(
        df, df.groupBy("club").count(), ["club"], size="count"
    )
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert sorted((row["id"], row["count"]) for row in rows) == [
        (i, 6 if i % 3 else 3000) for i in range(9000)
    ]
    assert len({row["task"] for row in rows if row["club"] is None}) == 6


def test_ranks_are_exact_for_ties_close_values_and_mixed_signs(spark):
    values = [-(2**63), -5, 0, 0, 0, 1, 10**9, 10**9, 10**9 + 1, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame(
        [(None, value) for value in values] + [("other", 7)],
        "team string, value bigint",
    )
    expected = {
        (None, value, values.count(value), values.index(value), len(values))
        for value in values
    }
    ranks = grouping.value_ranks(df, ["team"], "value").collect()
    assert set(map(tuple, ranks)) == expected | {("other", 7, 1, 0, 1)}


def test_skewed_club_uses_skew_join_when_dimensions_are_too_large_to_broadcast(
    spark, sql_settings
):
    sql_settings(NO_BROADCAST | SMALL_PARTITIONS)
    facts = spark.range(0, 300_000, 1, 8).selectExpr(
        "id AS player_id", "if(id % 3 = 0, 0, id % 1000) AS club_id", "0L AS season_id"
    )
    players = spark.range(300_000).selectExpr(
        "id AS player_id", "string(id) AS player_name"
    )
    clubs = spark.range(1000).selectExpr("id AS club_id", "string(id) AS club_name")
    staging = facts.selectExpr(
        "string(player_id) AS player_name",
        "string(club_id) AS club_name",
        *(f"0 AS {name}" for name in MEASURES),
    )
    joins = [
        named_facts(facts, players, clubs, spark.range(1).toDF("season_id")),
        merge.staged_facts(staging, players, clubs, 1).select("player_id", "club_id"),
        departed_players(
            clubs.selectExpr("club_name", "'new ' || club_name AS player_name"), staging
        ),
    ]
    for joined in joins:
        assert re.search(r"Join\(skew=true\) \[club_", get_final_plan(joined))


def test_resolve_record_keys_uses_skew_joins_for_unmatched_players_in_skewed_club(
    spark, sql_settings
):
    sql_settings(NO_BROADCAST | SMALL_PARTITIONS)
    ids_df = spark.range(0, 150_000, 1, 8)
    batch = ids_df.selectExpr(
        "string(id) AS player_name", "string(if(id % 3 = 0, 0, id % 1000)) AS club_name"
    )
    players = ids_df.filter("id % 3 > 0").selectExpr(
        "id AS player_id", "string(id) AS player_name"
    )
    clubs = spark.range(1000).selectExpr("id AS club_id", "string(id) AS club_name")
    seasons = spark.range(1).selectExpr("id AS season_id", "'2025-2026' AS season")
    facts = ids_df.selectExpr(
        "id AS player_id", "id % 1000 AS club_id", "id % 2 AS season_id"
    )
    plan = get_final_plan(
        resolve_record_keys(batch, players, clubs, seasons, facts, CURRENT_SEASON)
    )
    assert re.search(r"Join\(skew=true\) \[club_name", plan) and re.search(
        r"Join\(skew=true\) \[player_id", plan
    )


def test_similar_players_uses_broadcast_join_for_large_group_with_identical_features(
    spark, sql_settings, monkeypatch
):
    sql_settings(NO_BROADCAST)
    monkeypatch.setattr(grouping, "BROADCAST_GROUPS", 100)
    features = (f"if(id % 3 = 0, 0, id % 100) AS {name}" for name in FEATURES)
    facts = spark.range(3000).selectExpr(
        "id AS player_id",
        "id AS club_id",
        "0L AS season_id",
        "id + 1 AS market_value_eur",
        *features,
    )
    players = spark.range(3000).selectExpr(
        "id AS player_id", "'Pivote' AS main_position"
    )
    plan = get_final_plan(similar_players(facts, players))
    joins = set(re.findall(r"(\w+)Join \[coalesce\(root.*?, (Inner|LeftAnti)", plan))
    assert joins == {
        ("BroadcastHash", "Inner"),
        ("BroadcastHash", "LeftAnti"),
        ("SortMerge", "Inner"),
    }


@pytest.mark.parametrize(
    "query",
    [
        records.dedupe_players,
        reports.top_producers_by_position,
        reports.bargain_shortlist,
        reports.club_dependency,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, tiny_data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, tiny_data_dir))
    )


def test_update_metrics_does_not_shuffle_facts(spark, data_dir, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    facts, dim_player = read_tables(spark, data_dir, "fact_player", "dim_player")
    assert "ShuffleQueryStage" in get_final_plan(facts_with_players(facts, dim_player))
    assert "ShuffleQueryStage" not in get_final_plan(update_metrics(facts, dim_player))


def test_html_parsing_skips_repartition_when_input_has_enough_partitions(
    spark, data_dir, sql_settings
):
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": 200_000
            // spark.sparkContext.defaultParallelism
        }
    )
    plan = get_final_plan(pages.extract_profiles(spark, data_dir))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan.split("MapInArrow")[1]


def test_partition_pruning_applies_to_pages_partitioned_by_kind(
    spark, tiny_data_dir, tmp_path
):
    stored_pages = read_table(spark, tiny_data_dir, "stored_pages").withColumn(
        "kind", page_kind(col("url"))
    )
    stored_pages.write.partitionBy("kind").parquet(f"{tmp_path}/stored_pages.parquet")
    profiles = pages.extract_profiles(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*= profil", get_final_plan(profiles))
    assert_same_rows(profiles, pages.extract_profiles(spark, tiny_data_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_data_dir, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(valuation.split_train_test(spark, tiny_data_dir))
    assert "GreaterThan(market_value_eur,0)" in plan
    assert (
        "struct<player_id:bigint,club_id:bigint,season_id:bigint,market_value_eur:bigint>"
        in plan
    )
