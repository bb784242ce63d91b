"""Skew-resistant helpers for per-group ranking, deduplication and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from pitchledger.sources.scratch import materialize

# Maximum number of summary rows to broadcast. Each row holds a group key and a few aggregates.
BROADCAST_GROUPS = 100_000


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes a rank limit of up to 1,000 into each map task (a partial ``WindowGroupLimit``), so each
    task shuffles at most ``count`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        df.withColumn("place", row_number)
        .filter(f"place <= {count}")
        .withColumn("place", expr("bigint(place)"))
    )


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per group. Unlike ``dropDuplicates``, the result is independent of partitioning."""
    return top_per_group(df, group, order, 1).drop("place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, matching ``groupBy`` semantics. Keeps the join keys from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def attach_summary(
    df: DataFrame,
    summary: DataFrame,
    group: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a per-group ``summary`` whose ``size`` column holds the group's row count.

    A small summary is broadcast in full. Otherwise only the hot keys are broadcast: groups with more than
    ``1 / BROADCAST_GROUPS`` of all rows, of which there are at most ``BROADCAST_GROUPS``. Their rows avoid
    the shuffle, and the remaining groups are small enough for a shuffle join.
    """
    summary = materialize(summary, "summary")
    group_count, total_rows = summary.agg(F.count("*"), F.sum(size)).first()
    if group_count <= BROADCAST_GROUPS:
        return join_null_safe(df, broadcast(summary), group, how)
    hot_groups = broadcast(summary.filter(col(size) > total_rows / BROADCAST_GROUPS))
    remaining_rows = join_null_safe(df, hot_groups, group, "left_anti")
    return join_null_safe(df, hot_groups, group).unionByName(
        join_null_safe(remaining_rows, summary, group, how)
    )


def value_ranks(
    df: DataFrame, group: Sequence[str], value: str, copies: str | None = None
) -> DataFrame:
    """Compute exact per-group ranks of a non-null numeric column without sorting a whole group in one task.

    Returns one row per group and distinct value, with the counts ``ties`` (rows with that value), ``below`` (rows
    with a smaller value) and ``group_rows``. Rows are first counted by value. Running totals are then computed within
    logarithmic buckets about 0.1% of the value wide, and offset by the totals of the lower buckets. ``copies``
    optionally names a frequency weight column; by default each row counts once.
    """
    value_counts = df.groupBy(*group, value).agg(
        (F.sum(copies) if copies else F.count("*")).alias("ties")
    )
    value_counts = value_counts.withColumn(
        "band", expr(f"floor(signum({value}) * log1p(abs(double({value}))) * 1000)")
    )
    group_window = Window.partitionBy(*group)
    bucket_offsets = (
        value_counts.groupBy(*group, "band")
        .agg(F.sum("ties").alias("band_rows"))
        .select(
            *group,
            "band",
            (
                F.sum("band_rows").over(group_window.orderBy("band")) - col("band_rows")
            ).alias("below_band"),
            F.sum("band_rows").over(group_window).alias("group_rows"),
        )
    )
    rank_in_bucket = F.sum("ties").over(
        Window.partitionBy(*group, "band").orderBy(value)
    ) - col("ties")
    return join_null_safe(
        value_counts.withColumn("below_in_band", rank_in_bucket),
        bucket_offsets,
        [*group, "band"],
    ).selectExpr(
        *group, value, "ties", "below_band + below_in_band AS below", "group_rows"
    )
