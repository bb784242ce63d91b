"""Iterative graph algorithms. Each iteration is checkpointed to shared storage to truncate lineage."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from pitchledger.sources.scratch import checkpoint, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVELS_PER_TABLE = 8
# Approximate maximum number of edges a task holds in memory.
_EDGE_BATCH_SIZE = 100_000


def shortest_paths_to_targets(
    edges: DataFrame, is_target: Callable[[Column], Column]
) -> DataFrame:
    """Find shortest paths along directed ``(source, target)`` edges by reverse breadth-first search from the targets.

    Returns every ``node`` with its ``steps`` to the nearest target and the smallest ``next_node`` on such a path.
    Both are null if no target is reachable.
    """
    edges = materialize(edges.distinct(), "edges")
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    null_node = lit(None).cast(edges.schema["source"].dataType)
    targets = nodes.filter(is_target(col("node"))).withColumns(
        {"steps": expr("0L"), "next_node": null_node}
    )
    visited = frontier = checkpoint(targets)
    for distance in itertools.count(1):
        frontier = checkpoint(
            edges.join(frontier.selectExpr("node AS target"), "target", "left_semi")
            .groupBy(col("source").alias("node"))
            .agg(expr(f"{distance}L AS steps"), F.min("target").alias("next_node"))
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return nodes.join(visited, "node", "left")
        visited = visited.union(frontier)
        if distance % _LEVELS_PER_TABLE == 0:
            visited = checkpoint(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(left, right)`` edges with a representative node as its ``component``.

    Self-loops are ignored. Each iteration assigns new pseudo-random ranks and contracts every node into the
    lowest-ranked node known to be connected to it. This shrinks the graph by a constant factor regardless of topology,
    so even a long chain converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    node_type = edges.schema["left"].dataType.simpleString()
    mappings = []
    for iteration in itertools.count():
        edges = checkpoint(edges.filter("left != right"))
        # Coalesce as the graph shrinks: more edges per partition means more contraction per iteration.
        num_partitions = math.ceil(max(edges.count(), 1) / _EDGE_BATCH_SIZE)
        ranked_edges = edges.coalesce(num_partitions).selectExpr(
            "left",
            "right",
            f"xxhash64({iteration}, left) AS left_rank",
            f"xxhash64({iteration}, right) AS right_rank",
        )
        local_roots = checkpoint(
            ranked_edges.mapInArrow(
                _contract_local_components,
                f"node {node_type}, hub {node_type}, hub_rank bigint",
            )
        )
        if num_partitions == 1:
            break
        mapping = local_roots.groupBy("node").agg(
            F.min(struct("hub_rank", "hub"))["hub"].alias("component")
        )
        mappings.append(mapping := checkpoint(mapping))
        edges = (
            local_roots.join(mapping.selectExpr("node", "component AS left"), "node")
            .select("left", "hub")
            .distinct()
            .join(mapping.selectExpr("node AS hub", "component AS right"), "hub")
            .select("left", "right")
        )
    components = local_roots.selectExpr("node", "hub AS component")
    for earlier_mapping in reversed(mappings):
        later_mapping = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = earlier_mapping.join(
            later_mapping, "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return components


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run map-side union-find on each chunk of edges, mapping every node to its local component's lowest-ranked node."""
    for first_batch in batches:
        parents, edge_count = {}, 0

        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in itertools.chain([first_batch], batches):
            for left, right, left_rank, right_rank in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                low_root, high_root = sorted(
                    [find_root((left_rank, left)), find_root((right_rank, right))]
                )
                parents[high_root] = low_root
            if (edge_count := edge_count + len(batch)) >= _EDGE_BATCH_SIZE:
                break
        if parents:
            root_ranks, roots = zip(*map(find_root, list(parents)))
            nodes = [node for _, node in parents]
            node_type = first_batch["left"].type
            yield pa.record_batch(
                [
                    pa.array(nodes, node_type),
                    pa.array(roots, node_type),
                    pa.array(root_ranks, pa.int64()),
                ],
                names=["node", "hub", "hub_rank"],
            )
