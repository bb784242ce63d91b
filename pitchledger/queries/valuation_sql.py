"""DuckDB SQL equivalents of the model features, folds and baseline, run against views named after the input tables."""

from __future__ import annotations

from pitchledger.operators.features import FEATURES

MODEL_FEATURES = f"""
SELECT player_id, club_id, season_id, player_name,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}, market_value_eur
FROM fact_player JOIN dim_player USING (player_id) WHERE market_value_eur > 0"""

_EXAMPLES_WITH_FOLDS = f"""
SELECT *, CAST('0x' || md5(concat_ws(':', 42, player_id, club_id, season_id))[:8] AS BIGINT) % 5 AS fold
FROM ({MODEL_FEATURES})"""

TRAIN_TEST_SPLIT = f"SELECT player_id, club_id, season_id, fold, fold = 0 AS is_test FROM ({_EXAMPLES_WITH_FOLDS})"

MEAN_BASELINE_ERROR = f"""
WITH folded AS ({_EXAMPLES_WITH_FOLDS}), errors AS (
    SELECT *, CASE WHEN fold = 0 THEN market_value_eur - (SELECT avg(market_value_eur) FROM folded WHERE fold != 0) END
        AS miss
    FROM folded
)
SELECT count(*) FILTER (fold != 0) AS train_rows, count(*) FILTER (fold = 0) AS test_rows,
    avg(market_value_eur) FILTER (fold != 0) AS train_mean_eur, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    100 * avg(abs(miss) / market_value_eur) AS mape
FROM errors"""
