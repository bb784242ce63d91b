import numpy as np
from pyspark.sql.functions import expr

from pitchledger.functions.metrics import FORMULAS, METRICS
from pitchledger.operators import metrics
from pitchledger.plans.metrics import refresh_metrics
from pitchledger.plans.warehouse import create_warehouse
from pitchledger.queries.metrics import attacking_rates
from pitchledger.schemas import TABLES
from tests.support.tables import assert_same_rows, make_fact, make_df, player, read_rows

# Cases: a typical player; a player with a rounding tie, a capped minutes share and a null salary;
# a goalkeeper; a goal with zero minutes played; a fact with no matching dim_player row.
INPUTS = {
    "player_id": [1, 2, 3, 4, 99],
    "club_id": [1, 1, 2, 3, 1],
    "age": [24, 20, 30, 0, 24],
    "minutes_played": [1800, 720, 905, 0, 90],
    "appearances": [25, 7, 11, 0, 1],
    "goals": [10, 1, 0, 1, 50],
    "assists": [5, 1, 0, 0, 0],
    "yellow_cards": [4, 0, 2, 0, 0],
    "red_cards": [1, 0, 0, 0, 0],
    "goals_conceded": [0, 0, 12, 0, 0],
    "clean_sheets": [0, 0, 4, 1, 0],
    "injuries": [1, 0, 2, 2, 0],
    "market_value_eur": [20_000_000, 3_000_000, 5_000_000, 1_000_000, 1],
    "salary_eur": [2_000_000, None, 1_000_000, 600_000, 1],
}
EXPECTED = {
    "goals_per_90": [0.5, 0.12, 0, 0, None],
    "assists_per_90": [0.25, 0.12, 0, 0, None],
    "output_per_90": [0.75, 0.24, 0, 0, None],
    "minutes_per_card": [300, 720, 452, 0, None],
    "minutes_share_pct": [80, 100, 91.41, 0, None],
    "minutes_per_goal_conceded": [1800, 720, 75, 0, None],
    "clean_sheet_pct": [0, 0, 36.36, 0, None],
    "value_per_contribution_eur": [1_333_333, 1_500_000, 0, 1_000_000, None],
    "salary_per_contribution_eur": [133_333, 0, 0, 600_000, None],
    "value_m_per_output": [26.67, 12.5, 0, 0, None],
    "salary_per_minute_eur": [1111.11, 0, 1104.97, 600_000, None],
    "club_output_share_pct": [88.24, 11.76, 0, 100, None],
    "value_per_age_year_eur": [833_333, 150_000, 166_667, 40_000, None],
    "injuries_per_10_apps": [0.4, 0, 1.82, 20, None],
}


def test_metrics_match_hand_calculated_values(spark):
    facts_df = make_df(
        spark,
        "fact_player",
        [make_fact(**dict(zip(INPUTS, values))) for values in zip(*INPUTS.values())],
    )
    updated_df = metrics.update_metrics(
        facts_df, make_df(spark, "dim_player", map(player, [1, 2, 3, 4]))
    )
    assert (
        updated_df.orderBy("player_id").select(*METRICS).toArrow().to_pydict()
        == EXPECTED
    )


def test_rate_rounding_matches_numpy_for_realistic_season_totals(spark):
    grid_df = spark.range(41 * 3600).selectExpr(
        "id % 41 AS goals", "id DIV 41 + 1 AS minutes_played"
    )
    rates = grid_df.withColumn("rate", expr(FORMULAS["goals_per_90"])).toArrow()
    goals, minutes, rate = (column.to_numpy() for column in rates.columns)
    assert np.array_equal(rate, np.round(goals / minutes * 90, 2))


def test_club_output_aggregates_across_seasons_or_per_season(spark):
    facts_df = make_df(
        spark,
        "fact_player",
        [
            make_fact(1, season_id=3, goals=1),
            make_fact(1, season_id=7, goals=None, assists=3),
        ],
    )
    players_df = make_df(spark, "dim_player", [player(1)])

    def compute_shares(grouping):
        result_df = metrics.club_output_share(facts_df, players_df, grouping).orderBy(
            "season_id"
        )
        return [
            (row["club_output"], row["club_output_share_pct"])
            for row in result_df.collect()
        ]

    assert compute_shares(metrics.ALL_SEASONS) == [(4, 25.0), (4, None)]
    assert compute_shares(metrics.EACH_SEASON) == [(1, 100.0), (3, None)]


def test_refresh_preserves_columns_reports_row_count_and_is_idempotent(
    spark, odd_data_dir, tmp_path
):
    location = create_warehouse(spark, str(tmp_path), odd_data_dir).location
    first_snapshot = refresh_metrics(spark, location)
    second_snapshot = refresh_metrics(spark, location)
    existing_facts = read_rows(odd_data_dir, "fact_player")
    player_ids = {row["player_id"] for row in read_rows(odd_data_dir, "dim_player")}
    assert second_snapshot.read("fact_player").columns == [
        *TABLES["fact_player"].names,
        *METRICS,
    ]
    assert_same_rows(first_snapshot.read("fact_player").drop(*METRICS), existing_facts)
    assert_same_rows(
        second_snapshot.read("fact_player"), first_snapshot.read("fact_player")
    )
    assert first_snapshot.notes["facts_analysed"] == sum(
        row["player_id"] in player_ids for row in existing_facts
    )
    assert_same_rows(
        attacking_rates(spark, location), attacking_rates(spark, odd_data_dir)
    )
