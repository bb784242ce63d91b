"""Find like-for-like replacements for each player season by k-nearest-neighbour search on the value model's features."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pitchledger.operators.cells import Cells, split_into_cells
from pitchledger.operators.features import FEATURES, LABEL, model_features
from pitchledger.operators.grouping import attach_summary, top_per_group
from pitchledger.schemas import FACT_KEY
from pitchledger.sources.scratch import checkpoint, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Identifies one point in feature space within one peer group.
_POINT_KEY = ["root", *FEATURES]
_QUERY_COLUMNS = [*FACT_KEY, LABEL]
_CANDIDATE_ALIASES = {
    "player_id": "other_player_id",
    "club_id": "other_club_id",
    LABEL: "other_value_eur",
}
_PROBES_PER_BUCKET = 100_000
_QUERY_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9


def similar_players(
    facts: DataFrame, dim_player: DataFrame, k: int = 5, cell_rows: int = 2048
) -> DataFrame:
    """For each valued fact, find the ``k`` nearest facts of other players in the same season and position.

    Distance is Euclidean over the eight features, each divided by its standard deviation. ``saving_eur`` is how much
    cheaper the replacement is. The search is exact, and compares a fact with ``cell_rows`` candidates at a time.
    """
    points = model_features(facts, dim_player, "main_position").selectExpr(
        *_QUERY_COLUMNS,
        "to_json(array(string(season_id), main_position)) AS root",
        *(f"double({name}) AS {name}" for name in FEATURES),
    )
    points = _flag_dense_points(points, k)
    stddevs = points.selectExpr(*(f"stddev_pop({name})" for name in FEATURES)).first()
    scales = {name: stddev or 1.0 for name, stddev in zip(FEATURES, stddevs)}

    # Many players can have identical features, e.g. those of the same age who never played. Their neighbours are all
    # at distance zero, and since ties go to the smallest ids, only the first rows of a dense point can be candidates.
    dense_points = points.filter("in_crowd")
    dense_candidates = materialize(
        _limit_dense_candidates(dense_points, k), "crowd-heads"
    )
    lookup = dense_candidates.select(
        *_POINT_KEY, "crowd", *_CANDIDATE_ALIASES
    ).withColumnsRenamed(_CANDIDATE_ALIASES)
    exact_matches = attach_summary(
        dense_points.drop("crowd"), lookup, _POINT_KEY, size="crowd"
    )
    exact_matches = exact_matches.filter("player_id != other_player_id").withColumn(
        "distance", lit(0.0)
    )

    matches = _search(
        split_into_cells(
            points.filter("NOT in_crowd").union(dense_candidates), scales, cell_rows
        ),
        k,
    )
    pairs = matches.union(exact_matches.select(matches.columns))
    return top_per_group(
        pairs, FACT_KEY, ["distance", "other_player_id", "other_club_id"], k
    ).selectExpr(
        *FACT_KEY,
        "place",
        "other_player_id",
        "other_club_id",
        "distance",
        f"{LABEL} - other_value_eur AS saving_eur",
    )


def _flag_dense_points(points: DataFrame, k: int) -> DataFrame:
    """Materialize the rows with ``in_crowd``, set when at least ``k`` other players are known to share the point.

    Players are hashed into a 64-bit bitmap, whose bit count is a lower bound on the distinct player count. Small
    dense points may be missed as a result, and fall back to the regular search.
    """
    player_count = expr(
        "bit_count(bit_or(shiftleft(1L, pmod(hash(player_id), 64)))) AS players"
    )
    point_counts = points.groupBy(*_POINT_KEY).agg(
        player_count, count("*").alias("crowd")
    )
    flagged = attach_summary(
        points,
        point_counts.filter(f"players > {k}"),
        _POINT_KEY,
        size="crowd",
        how="left",
    )
    return materialize(
        flagged.selectExpr(*points.columns, "crowd", "crowd IS NOT NULL AS in_crowd"),
        "features",
    )


def _limit_dense_candidates(dense_points: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` rows per player and ``2 * k`` per point, so ``k`` remain after excluding the query player."""
    top_per_player = top_per_group(
        dense_points, [*_POINT_KEY, "player_id"], ["club_id"], k
    )
    return top_per_group(
        top_per_player, _POINT_KEY, ["player_id", "club_id"], 2 * k
    ).drop("place")


def _search(cells: Cells, k: int) -> DataFrame:
    """Probe one nearby cell to bound the search radius, then probe every other cell within that radius."""
    queries = cells.in_populous_cells(cells.points.filter("NOT in_crowd")).withColumn(
        "radius", lit(np.inf)
    )
    matches = _search_cells(queries, cells, k)
    if cells.levels:
        matches = materialize(matches, "neighbours")
        radius = f"coalesce(get(nearest.distance, {k - 1}), radius) AS radius"
        probes = cells.within_radius(
            matches.selectExpr(
                *_QUERY_COLUMNS, *_POINT_KEY, radius, "cell AS first_cell"
            )
        )
        matches = matches.union(
            _search_cells(probes.filter("cell != first_cell"), cells, k)
        )
    return matches.selectExpr(*_QUERY_COLUMNS, "inline(nearest)")


def _search_cells(probes: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Add ``nearest`` to each probe: the closest points of other players in the probed cell, within its radius."""
    scales = cells.scales

    def search_bucket(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [("other_player_id", "ascending"), ("other_club_id", "ascending")]
        )
        batches = (
            queries.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE)
        )
        nearest = pa.chunked_array(
            [_find_nearest_neighbors(batch, candidates, scales, k) for batch in batches]
        )
        return queries.append_column("nearest", nearest)

    probes = checkpoint(probes.select("cell", *_QUERY_COLUMNS, *_POINT_KEY, "radius"))
    # Salt hot cells to avoid skew: hash their probes into buckets and replicate the cell's points to each bucket.
    hot_cells = (
        probes.groupBy("cell")
        .agg(count("*").alias("visits"))
        .filter(col("visits") > _PROBES_PER_BUCKET)
    )
    num_buckets = coalesce(ceil(col("visits") / _PROBES_PER_BUCKET), lit(1))
    probes, points = (
        attach_summary(df, hot_cells, ["cell"], "visits", "left")
        for df in (probes, cells.points)
    )
    probes = probes.withColumn("share", pmod(xxhash64(*FACT_KEY), num_buckets)).drop(
        "visits"
    )
    points = points.withColumn("share", explode(sequence(lit(0), num_buckets - 1)))
    # The two sides of a cogroup need distinct columns, or Spark's column pruning drops them from one side.
    aliases = {
        **{name: f"other_{name}" for name in ("cell", "share", *scales)},
        **_CANDIDATE_ALIASES,
    }
    candidates = points.select(*aliases).withColumnsRenamed(aliases)
    fields = ", ".join(f"{name} bigint" for name in _CANDIDATE_ALIASES.values())
    schema = f"{probes.schema.toNullable().toDDL()}, nearest array<struct<distance double, {fields}>>"
    cogrouped = probes.groupBy("cell", "share").cogroup(
        candidates.groupBy("other_cell", "other_share")
    )
    return cogrouped.applyInArrow(search_bucket, schema).drop("share")


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, scales: Mapping[str, float], k: int
) -> pa.ListArray:
    """Prefilter candidates with a matrix product (fast, but prone to rounding error), then rank by exact distance."""
    scale_vector = np.array(list(scales.values()))
    query_points = np.column_stack([queries[feature].to_numpy() for feature in scales])
    candidate_points = np.column_stack(
        [candidates[f"other_{feature}"].to_numpy() for feature in scales]
    )
    radius = queries["radius"].to_numpy()
    is_same_player = (
        queries["player_id"].to_numpy()[:, None]
        == candidates["other_player_id"].to_numpy()
    )

    left = (query_points - candidate_points[0]) / scale_vector
    right = (candidate_points - candidate_points[0]) / scale_vector
    left_sq_norms = np.square(left).sum(axis=1)
    right_sq_norms = np.square(right).sum(axis=1)
    approx_scores = left @ (-2 * right.T)
    approx_scores += right_sq_norms
    approx_scores[is_same_player] = np.inf
    kth = min(k, len(candidate_points)) - 1
    threshold = np.minimum(
        np.partition(approx_scores, kth, axis=1)[:, kth],
        np.square(radius) - left_sq_norms,
    )
    threshold += _ROUNDING_TOLERANCE * (left_sq_norms + right_sq_norms.max())
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(approx_scores <= threshold[:, None]), len(candidate_points)
    )

    distance = np.sqrt(
        np.square(
            (query_points[query_idx] - candidate_points[candidate_idx]) / scale_vector
        ).sum(axis=1)
    )
    order = np.lexsort((distance, query_idx))
    order = order[~is_same_player[query_idx[order], candidate_idx[order]]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    columns = [
        distance[order],
        *(
            candidates[name].to_numpy()[candidate_idx[order]]
            for name in _CANDIDATE_ALIASES.values()
        ),
    ]
    offsets = np.searchsorted(
        query_idx[order], np.arange(len(query_points) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(columns, ["distance", *_CANDIDATE_ALIASES.values()]),
    )
