"""Helpers for starting streaming queries that publish to stored tables.

A stream's checkpoint and state store are kept alongside its tables, and each micro-batch is published exactly once,
together with its batch ID. Restarting a job on the same location therefore resumes it without data loss or duplicates.
No job sets a watermark: rows can arrive weeks late, and late data must not be dropped.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchledger.schemas import TABLES
from pitchledger.sources.files import join_path
from pitchledger.sources.snapshots import Snapshot

# Takes the published snapshot and a micro-batch, and returns the next, still unpublished, snapshot.
ApplyBatch = Callable[[Snapshot, DataFrame], Snapshot]

# Split a large backlog into batches, so that an interruption loses only the work on the current batch.
_BYTES_PER_BATCH = 128 << 30
# Spark rejects chained aggregations by default, because a watermark could drop the first one's updates, and a sum
# would double-count them. The chains here have no watermark, and use only sets and min/max downstream.
_CORRECTNESS_CHECK_KEY = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with the schema of ``table_name``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(TABLES[table_name]).options(**rate_limit)
    # By default Spark skips files a week older than the newest one, which could drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so turn the path's last character into a glob pattern.
    return reader.parquet(re.sub(r"(\w)/*\Z", r"[\1]", str(path)))


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add a ``batch`` timestamp column that is constant within a micro-batch and stable across retries."""
    return stream.withColumn("batch", unix_micros(current_timestamp()))


def start(
    writer: DataStreamWriter, location: str, stream_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"5 minutes"``. If unset, it stops once caught up."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", join_path(location, "_streams", stream_name)
    ).start()


def publish_batches(
    stream: DataFrame,
    snapshot: Snapshot,
    stream_name: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Publish ``snapshot``, then apply each micro-batch to the latest snapshot and publish the result.

    ``apply_batch`` must evaluate the whole batch exactly once, since that is what updates the state store.
    """
    batch_id_key = f"{stream_name}_batch"
    conf = stream.sparkSession.conf

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_snapshot = Snapshot.open(batch_df.sparkSession, snapshot.location)
        if batch_id < (last_batch_id := latest_snapshot.notes.get(batch_id_key, -1)):
            raise RuntimeError(
                f"the folder _streams of {snapshot.location} is older than its tables"
            )
        if batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(latest_snapshot, batch_df).note(
                **{batch_id_key: batch_id}
            ).publish()

    snapshot.publish()
    with _QUERY_START_LOCK:
        original_value = conf.get(_CORRECTNESS_CHECK_KEY)
        conf.set(_CORRECTNESS_CHECK_KEY, False)
        try:
            return start(
                stream.writeStream.outputMode("update").foreachBatch(publish_batch),
                snapshot.location,
                stream_name,
                every,
            )
        finally:
            conf.set(_CORRECTNESS_CHECK_KEY, original_value)


def publish_aggregates(
    aggregates: DataFrame,
    location: str,
    table_name: str,
    key_cols: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table_name``, writing only the groups that each batch updates."""

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        return snapshot.append(table_name, batch_df)

    snapshot = Snapshot.open(aggregates.sparkSession, location).declare(
        table_name, aggregates.schema, key=key_cols
    )
    return publish_batches(aggregates, snapshot, table_name, apply_batch, every)
