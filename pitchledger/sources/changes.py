"""Append-only change tables (merge-on-read), which let a stream update a table without rewriting it.

Each batch appends new rows for the affected keys, tagged with its batch ID. A key's current rows are those from its
latest batch. Rows are sorted by a hash bucket of the first key column, so the next batch can use Parquet statistics
to skip the buckets it does not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import collect_set, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField

from pitchledger.operators.grouping import join_null_safe

NUM_BUCKETS = 4096
CHANGE_FIELDS = (
    StructField("_withdrawn", BooleanType()),
    StructField("_batch", LongType()),
    StructField("_bucket", LongType()),
)
# A page is the smallest unit of data skipping in Parquet.
WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def build_changes(
    df: DataFrame,
    key: Sequence[str],
    batch_id: int,
    deletes_df: DataFrame | None = None,
) -> DataFrame:
    """Build change records that replace the rows of each key in ``df`` and delete keys found only in ``deletes_df``."""
    changes_df = df.withColumn("_withdrawn", lit(False))
    if deletes_df is not None:
        changes_df = changes_df.unionByName(
            deletes_df.select(*key, lit(True).alias("_withdrawn")),
            allowMissingColumns=True,
        )
    changes_df = changes_df.withColumns(
        {"_batch": lit(batch_id).cast("long"), "_bucket": _bucket(key[0])}
    )
    return changes_df.hint("rebalance", "_bucket").sortWithinPartitions("_bucket")


def get_current_rows(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows from the latest batch for each key, including tombstones."""
    batch_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_batch")))
    return changes_df.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")


def compact_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compact a change table, equivalent to calling ``build_changes`` on its current rows with batch ID 0.

    All changes for a key share a bucket, so a single shuffle and sort both finds the latest rows and orders the result.
    """
    latest_df = get_current_rows(changes_df.repartition("_bucket"), ["_bucket", *key])
    return latest_df.filter("NOT _withdrawn").withColumn("_batch", lit(0).cast("long"))


def filter_changes_by_keys(
    changes_df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Return the changes that match ``keys_df`` on the first key ``column``, scanning only the matching buckets."""
    (buckets,) = keys_df.agg(collect_set(_bucket(column))).first()
    pruned_df = changes_df.filter(
        f"_bucket IN ({', '.join(f'{bucket}L' for bucket in buckets) or 'NULL'})"
    )
    return join_null_safe(
        pruned_df, keys_df.select(column).distinct(), [column], "left_semi"
    )


def _bucket(column: str) -> Column:
    return pmod(xxhash64(column), lit(NUM_BUCKETS))
