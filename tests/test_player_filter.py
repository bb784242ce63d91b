"""Tests that filtering facts with a player ID bitmap matches a regular join to the player dimension."""

from collections import Counter

import pytest

from pitchledger.operators import star
from pitchledger.operators.features import model_features
from tests.test_skew import NO_BROADCAST, get_final_plan
from tests.test_trees import generate_examples

KNOWN_IDS = [None, -(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
OTHER_IDS = [1 - 2**63, -64, -2, 1, 32, 127, 128, 2**32, 2**63 - 2]


@pytest.mark.parametrize(
    ("known", "most_words"),
    [(KNOWN_IDS, 99), (KNOWN_IDS, 2), (KNOWN_IDS + [63], 99), ([], 99)],
)
def test_filter_by_players_matches_regular_join(spark, monkeypatch, known, most_words):
    def make_ids_df(ids):
        id_literals = ", ".join(
            "NULL" if player_id is None else f"'{player_id}'" for player_id in ids
        )
        return spark.sql(
            f"SELECT explode(CAST(array({id_literals}) AS array<bigint>)) AS player_id"
        )

    monkeypatch.setattr(star, "_MOST_ID_WORDS", most_words)
    facts = make_ids_df(2 * (KNOWN_IDS + OTHER_IDS))
    players = make_ids_df(known)
    for how in ("inner", "left_anti"):
        expected = facts.join(players, "player_id", how).collect()
        assert Counter(
            star.filter_by_players(facts, players, how).collect()
        ) == Counter(expected)


def test_model_features_avoids_shuffle_join_with_large_dimension(spark, sql_settings):
    sql_settings(NO_BROADCAST)
    features = model_features(
        generate_examples(spark, 3000), spark.range(0, 3000, 2).toDF("player_id")
    )
    assert "hashpartitioning(player_id" not in get_final_plan(features)
    assert sorted(row["player_id"] for row in features.collect()) == list(
        range(0, 3000, 2)
    )
