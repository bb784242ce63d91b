"""Tests that approximate reports stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from pitchledger.operators.club_reports import squad_turnover
from pitchledger.operators.market_reports import PRICE_BANDS, value_quantiles
from pitchledger.queries import reports
from tests.support.tables import run_sql


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_data_dir):
    groups = run_sql(
        any_data_dir,
        """SELECT season_id, coalesce(main_position, '') AS position,
            list(market_value_eur ORDER BY market_value_eur) AS prices
        FROM fact_player JOIN dim_player USING (player_id) WHERE market_value_eur > 0 GROUP BY ALL""",
    )
    actual = {
        (row["season_id"], row["main_position"]): row
        for row in reports.approx_value_quantiles(spark, any_data_dir).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, prices = actual[group["season_id"], group["position"]], group["prices"]
        assert row["facts"] == len(prices)
        for name, quantile in PRICE_BANDS.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.001 * len(prices) + 1
                for rank in ranks
            )


def test_approx_turnover_is_close_to_exact_distinct_counts(spark, any_data_dir):
    exact = run_sql(
        any_data_dir,
        """SELECT club_id, count(*) AS facts, count(DISTINCT player_id) AS players,
            count(DISTINCT agency) FILTER (agency NOT IN ('', 'Sin agente')) AS agencies
        FROM fact_player JOIN dim_player USING (player_id) GROUP BY club_id ORDER BY club_id""",
    )
    actual = (
        reports.approx_squad_turnover(spark, any_data_dir).orderBy("club_id").collect()
    )
    assert [(row["club_id"], row["facts"]) for row in actual] == [
        (row["club_id"], row["facts"]) for row in exact
    ]
    for name in ("players", "agencies"):
        assert [row[name] for row in actual] == pytest.approx(
            [row[name] for row in exact], rel=0.03
        )


def test_sketches_stay_within_tolerance_for_large_group_without_agents(spark):
    facts = spark.range(1, 200_001).selectExpr(
        "id AS player_id", "1L AS club_id", "1L AS season_id", "id AS market_value_eur"
    )
    players = facts.selectExpr(
        "player_id", "'Sin agente' AS agency", "string(NULL) AS main_position"
    )
    assert tuple(squad_turnover(facts, players).first()) == (
        1,
        200_000,
        pytest.approx(200_000, rel=0.03),
        0,
    )
    assert list(value_quantiles(facts, players).first()[3:]) == pytest.approx(
        [20_000, 100_000, 180_000], abs=200
    )
