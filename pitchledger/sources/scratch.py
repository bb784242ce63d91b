"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from pitchledger.sources.files import unique_path


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchledger-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return unique_path(checkpoint_dir, f"pitchledger/{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    Besides truncating the lineage, this enables downstream column pruning and gives the planner accurate
    size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write the result of one loop iteration to a reliable checkpoint.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, Spark deletes it once no plan references it.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()
