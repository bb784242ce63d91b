"""Score a stream of player records with a saved value model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchledger.operators.features import FEATURES, IS_VALUED, LABEL
from pitchledger.sources.files import join_path, latest_version
from pitchledger.sources.models import load_model
from pitchledger.sources.snapshots import Snapshot
from pitchledger.streaming.runner import start
from pitchledger.streaming.runs import LISTING_KEY

_SCORE_COLUMN_TYPES = {
    **dict.fromkeys(LISTING_KEY, "bigint"),
    "player_name": "string",
    LABEL: "bigint",
    "predicted_value_eur": "double",
    "value_gap_eur": "double",
}


def start_value_scores_stream(
    player_snapshots: DataFrame,
    model_location: str,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one score per valued listing, exactly once. Read the output with ``read_value_scores``.

    ``model_location`` is a warehouse on which valuation has run, or the location of a standalone saved model. The
    stream pins the latest model version on its first start, so that its scores stay comparable.
    """
    spark = player_snapshots.sparkSession
    output_snapshot = Snapshot.open(spark, location)
    model_ref = output_snapshot.notes.get("scoring_model") or [
        str(model_location),
        latest_version(spark, model_location),
    ]
    model = load_model(Snapshot.open(spark, *model_ref))
    output_snapshot.note(scoring_model=model_ref).publish()
    listings = player_snapshots.filter(IS_VALUED).select(
        *LISTING_KEY, "player_name", LABEL, *FEATURES
    )
    scores = model.score(listings.dropDuplicates(list(LISTING_KEY))).select(
        *_SCORE_COLUMN_TYPES
    )
    writer = scores.writeStream.format("parquet").option(
        "path", join_path(location, "value_scores")
    )
    return start(writer, location, "value_scores", every)


def read_value_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the scores from all batches committed by ``start_value_scores_stream``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_COLUMN_TYPES.items()
    )
    return spark.read.schema(schema).parquet(join_path(location, "value_scores"))
