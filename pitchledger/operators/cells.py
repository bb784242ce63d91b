"""Partition points into cells of bounded size, so distance searches avoid all-pairs comparisons within a group.

The index is a k-d tree stored as one table per level. Each level is built with one aggregation over the points still in
oversized cells, and a search traverses the tree by joining against each level in turn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from pitchledger.sources.scratch import checkpoint, materialize

# Each split bisects a cell along up to four axes and appends one hexadecimal digit to its id.
_MAX_SPLIT_AXES = 4
# Prevents floating-point error from excluding a cell that lies exactly at the search radius.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Cells:
    """A k-d tree: ``points`` with their ``cell`` and its size (``rows``), and bounding boxes per non-root level."""

    points: DataFrame
    levels: Sequence[DataFrame]
    scales: Mapping[str, float]
    cell_rows: int

    def in_populous_cells(self, points: DataFrame) -> DataFrame:
        """Reassign points in sparse cells to a nearby well-populated ``cell``. Every split produces at least one."""
        is_populous = f"rows > {self.cell_rows >> _MAX_SPLIT_AXES}"
        child_distances = f"transform(children, box -> struct({self._squared_gap('box.')} AS gap, box.child))"
        next_cell = expr(f"coalesce(array_min({child_distances}).child, cell)")
        reassigned = points.filter(f"NOT {is_populous}").withColumn("cell", col("root"))
        for level in self.levels:
            children = (
                level.filter(is_populous)
                .groupBy("parent")
                .agg(expr("collect_list(struct(*)) AS children"))
            )
            reassigned = (
                reassigned.join(children, expr("cell = parent"), "left")
                .withColumn("cell", next_cell)
                .select(points.columns)
            )
        return points.filter(is_populous).union(reassigned)

    def within_radius(self, queries: DataFrame) -> DataFrame:
        """Expand each query whose root was split to one row per leaf ``cell`` with a bounding box within ``radius``."""
        join_condition = expr(
            f"cell = parent AND {self._squared_gap()} <= radius * radius * {_RADIUS_TOLERANCE_FACTOR}D"
        )
        updates = {
            "cell": coalesce("child", "cell"),
            "descends": coalesce("is_split", "descends"),
        }
        queries = queries.withColumns({"cell": col("root"), "descends": lit(True)})
        for depth, level in enumerate(self.levels):
            if depth:
                queries = checkpoint(queries)
            queries = (
                queries.join(level, join_condition, "left")
                .withColumns(updates)
                .select(queries.columns)
            )
        return queries.filter("NOT descends").drop("descends")

    def _squared_gap(self, box_prefix: str = "") -> str:
        """Build a SQL expression for the minimum squared distance from a point to a bounding box."""
        return " + ".join(
            f"pow(greatest({box_prefix}low_{axis} - {axis}, {axis} - {box_prefix}high_{axis}, 0) * {1 / scale!r}D, 2)"
            for axis, scale in self.scales.items()
        )


def split_into_cells(
    points: DataFrame, scales: Mapping[str, float], cell_rows: int
) -> Cells:
    """Split each ``root`` group until every cell has at most ``cell_rows`` points, or only identical points.

    ``scales`` maps each coordinate column, which must be a double, to the unit length along that axis.
    ``points`` is scanned several times, so it should be materialized.
    """
    splits = (f"get(cuts, {index})" for index in range(_MAX_SPLIT_AXES))
    child_bits = (
        f"if(array({', '.join(scales)})[{split}.axis] > {split}.at, {1 << bit}, 0)"
        for bit, split in enumerate(splits)
    )
    child_id = expr(f"cell || hex({' + '.join(child_bits)})")
    parent_id = expr("left(cell, length(cell) - 1)")
    remaining = points.withColumn("cell", col("root"))
    leaf_points, levels = [], []
    while True:
        boxes = materialize(
            _compute_bounding_boxes(remaining, scales, cell_rows), "boxes"
        ).selectExpr("*", "size(cuts) > 0 AS is_split")
        levels.append(
            boxes.withColumn("parent", parent_id)
            .withColumnRenamed("cell", "child")
            .drop("cuts")
        )
        leaf_points.append(
            remaining.join(boxes.filter("NOT is_split").select("cell", "rows"), "cell")
        )
        oversized_cells = boxes.filter("is_split").select("cell", "cuts")
        if oversized_cells.isEmpty():
            return Cells(
                materialize(reduce(DataFrame.unionByName, leaf_points), "cells"),
                levels[1:],
                scales,
                cell_rows,
            )
        remaining = checkpoint(
            remaining.join(oversized_cells, "cell")
            .withColumn("cell", child_id)
            .drop("cuts")
        )


def _compute_bounding_boxes(
    points: DataFrame, scales: Mapping[str, float], cell_rows: int
) -> DataFrame:
    """Compute each cell's size, bounding box and, if oversized, ``cuts`` at the mean of its highest-variance axes."""
    bounds, splits = [], []
    for axis_index, (axis, scale) in enumerate(scales.items()):
        low = f"min({axis})"
        high = f"max({axis})"
        mean = f"avg({axis})"
        bounds += [f"{low} AS low_{axis}", f"{high} AS high_{axis}"]
        threshold = f"if({mean} >= {low} AND {mean} < {high}, {mean}, {low})"
        split = f"named_struct('spread', stddev_pop({axis}) / {scale!r}D, 'axis', {axis_index}, 'at', {threshold})"
        splits.append(f"if({low} < {high}, {split}, NULL)")
    num_splits = f"if(count(*) > {cell_rows}, least(int(log2(count(*) / {cell_rows})) + 2, {_MAX_SPLIT_AXES}), 0)"
    top_splits = f"slice(sort_array(array_compact(array({', '.join(splits)})), false), 1, {num_splits}) AS cuts"
    return points.groupBy("cell").agg(
        *map(expr, ["count(*) AS rows", *bounds, top_splits])
    )
