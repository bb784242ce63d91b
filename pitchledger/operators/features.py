"""Feature preparation and deterministic fold assignment for the market value model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pitchledger.config import ForestSettings
from pitchledger.operators.star import facts_with_players, filter_by_players
from pitchledger.schemas import FACT_KEY

FEATURES = (
    "age",
    "minutes_played",
    "goals",
    "assists",
    "appearances",
    "yellow_cards",
    "red_cards",
    "injuries",
)
LABEL = "market_value_eur"
# A market value of 0 means the value is missing on the source site.
IS_VALUED = f"{LABEL} > 0"
FOLDS = 5
TEST_FOLD = 0


def model_features(
    facts: DataFrame, dim_player: DataFrame, *attributes: str
) -> DataFrame:
    """Select the key, player ``attributes``, features and label for labelled facts of players in ``dim_player``."""
    labelled_facts = facts.filter(IS_VALUED)
    if attributes:
        labelled_facts = facts_with_players(labelled_facts, dim_player, *attributes)
    else:
        labelled_facts = filter_by_players(labelled_facts, dim_player)
    return labelled_facts.select(*FACT_KEY, *attributes, *FEATURES, LABEL).fillna(
        0, FEATURES
    )


def with_folds(facts: DataFrame, seed: int = ForestSettings.seed) -> DataFrame:
    """Add ``fold`` and ``is_test``, which flags about a fifth of the rows as the test set.

    The fold depends only on a seeded hash of the fact key. Unlike ``randomSplit``, this keeps the assignment
    stable across repartitioning and later loads.
    """
    hash_sql = f"md5(concat_ws(':', {seed}, {', '.join(FACT_KEY)}))"
    facts_with_fold = facts.withColumn(
        "fold", expr(f"bigint(conv(left({hash_sql}, 8), 16, 10)) % {FOLDS}")
    )
    return facts_with_fold.withColumn("is_test", col("fold") == TEST_FOLD)
