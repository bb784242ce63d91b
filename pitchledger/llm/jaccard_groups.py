"""Find exact Jaccard links in candidate groups too large for one task, without an all-pairs comparison.

Each member is encoded as its differences from the group's consensus: the shingles present in a majority of members.
Two sets meet the threshold ``p / q`` if ``(p + q) * overlap >= p * (size + other size)``, and their overlap follows
from each set's overlap with the consensus and the differences they share. Each member therefore gets a score, its
slack, such that

    two members are linked if and only if their slacks plus the weight of their shared differences total at least 0.

The algorithm has four steps, all exact:

1. A difference unique to one member only affects its slack. Otherwise identical members are merged into one profile.
2. Pairs linked by slack alone are counted from a histogram of slacks. This handles templated pages.
3. Any other link requires a shared difference among the rarest of both members: the prefix filter of Xiao et al.,
   "Efficient similarity joins for near duplicate detection" (2008). This handles chains of overlapping texts.
4. A profile is shuffled only to blocks where it still has a candidate match after the prefix and length filters.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    first,
    pmod,
    size,
    when,
    xxhash64,
)

from pitchledger.llm.jaccard_tiles import (
    LINKS_SCHEMA,
    block_load,
    build_link_rows,
    compute_weighted_overlaps,
    build_shingle_index,
)
from pitchledger.llm.words import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    mix64,
    stable_argsort,
    is_run_start,
)
from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize

# A token represents all shingles that occur in the same set of members. `tokens` lists the differences, rarest first.
# `indexed` and `probed` are the index and probe prefix lengths. `reach` is the slack plus the total token weight.
_PROFILE_FIELDS = {
    "slack": "long",
    "reach": "long",
    "tokens": "array<long>",
    "weights": "array<long>",
    "indexed": "long",
    "probed": "long",
}
_BYTES_PER_TOKEN = 16


def find_filtered_links(
    members: DataFrame,
    threshold: float,
    width: int,
    block_bytes: int,
    count_links: bool,
    max_tasks: int,
) -> DataFrame:
    """Compute ``jaccard_join.find_exact_links`` for members annotated with their group's ``size`` and ``blocks`` count.

    If ``count_links`` is false, members already linked by slack skip probing and the link counts are not meaningful.
    Large groups are often a small part of the corpus, so at most ``max_tasks`` tasks write each intermediate table.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    member_profiles = materialize(
        _build_member_profiles(
            _with_block_key(members, max_tasks), ratio, width, max_tasks
        ).coalesce(max_tasks),
        "differences",
    )
    profiles = member_profiles.groupBy("area", "profile").agg(
        F.min("node").alias("node"),
        F.min("home").alias("home"),
        F.sum("copies").alias("copies"),
        count("*").alias("members"),
        *(first(name).alias(name) for name in _PROFILE_FIELDS),
    )
    profiles = profiles.withColumn(
        "load", block_load(_BYTES_PER_TOKEN * size("tokens"), block_bytes)
    )
    profiles = _with_guaranteed_links(
        materialize(profiles.coalesce(max_tasks), "profiles"), max_tasks
    )
    guaranteed_links = profiles.filter("hub IS NOT NULL").selectExpr(
        "node", "hub", "sure - if(slack >= 0, copies, 0) AS links"
    )
    probe_profiles = profiles if count_links else profiles.filter("hub IS NULL")
    profile_links = materialize(
        guaranteed_links.filter("links > 0").union(
            _verify_candidate_links(probe_profiles, profiles, max_tasks)
        ),
        "profile-links",
    )

    linked_profiles = profiles.join(
        profile_links.groupBy("node").agg(F.sum("links").alias("outside")),
        "node",
        "left",
    ).selectExpr(
        "area",
        "profile",
        "members",
        "node AS hub",
        "outside",
        "if(slack + reach >= 0, copies, NULL) AS inside",
    )
    linked_profiles = linked_profiles.filter(
        "outside IS NOT NULL OR (inside IS NOT NULL AND members > 1)"
    ).coalesce(max_tasks)
    member_links = attach_summary(
        member_profiles.select("area", "profile", "node", "copies"),
        linked_profiles,
        ["area", "profile"],
        "members",
    )
    member_links = member_links.selectExpr(
        "node", "hub", "zeroifnull(outside) + zeroifnull(inside - copies) AS links"
    )
    return member_links.union(profile_links.selectExpr("node", "hub", "0L"))


def _with_block_key(members: DataFrame, max_tasks: int) -> DataFrame:
    """Add the block key ``home``, which co-locates members by minimum shingle hash unless that hash is a hot key."""
    hot_keys = members.groupBy("area", "lowest").agg(
        count("*").alias("crowd"), F.sum("load").alias("crowd_load")
    )
    hot_keys = hot_keys.filter("crowd_load > 0.125").coalesce(max_tasks)
    members = attach_summary(members, hot_keys, ["area", "lowest"], "crowd", "left")
    return members.withColumn("home", xxhash64(expr("if(crowd IS NULL, lowest, node)")))


def _build_member_profiles(
    members: DataFrame, threshold: Fraction, width: int, max_tasks: int
) -> DataFrame:
    """Build each member's profile. Shingles are pre-aggregated per block so common ones do not skew the shuffle."""

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, postings, offsets = build_shingle_index(
            block["text"].combine_chunks(), width
        )
        node_hashes = mix64(block["node"].to_numpy().view(np.uint64)).view(np.int64)
        tokens = np.bitwise_xor.reduceat(node_hashes[postings], offsets[:-1])
        shingle_stats = {"shingle": hashes, "held": np.diff(offsets), "token": tokens}
        return pa.table(
            {name: pa.repeat(block[name][0], len(hashes)) for name in block_columns}
            | shingle_stats
        )

    def build_profiles(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        member_columns = {
            name: block[name] for name in ("area", "node", "copies", "home")
        }
        return pa.table(
            member_columns
            | _compute_block_profiles(block, shared_shingles, threshold, width)
        )

    block_columns = ("area", "size", "blocks", "block")
    blocks = members.withColumn("block", pmod("home", "blocks")).groupBy(
        "area", "block"
    )
    counts = blocks.applyInArrow(
        count_shingles,
        f"{' long, '.join(block_columns)} long, shingle long, held long, token long",
    )
    counts = materialize(counts.coalesce(max_tasks), "shingle-counts")
    totals = counts.groupBy("area", "size", "blocks", "shingle").agg(
        F.sum("held"), bit_xor("token")
    )
    totals = totals.toDF(*counts.drop("block").columns).filter("held > 1")
    totals = materialize(totals.coalesce(max_tasks), "shared-shingles")
    consensus = totals.filter("2 * held > size").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    non_consensus = totals.filter("2 * held <= size").join(
        counts.select("area", "block", "shingle"), ["area", "shingle"]
    )
    shared_shingles = (
        consensus.unionByName(non_consensus)
        .drop("size", "blocks")
        .groupBy("area", "block")
    )
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _PROFILE_FIELDS.items()
    )
    schema = f"area long, node long, copies long, home long, {fields}, profile binary"
    return blocks.cogroup(shared_shingles).applyInArrow(build_profiles, schema)


def _compute_block_profiles(
    block: pa.Table, shared_shingles: pa.Table, threshold: Fraction, width: int
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the profile columns for one block.

    ``shared_shingles`` contains the consensus, plus the block's other shingles that occur in multiple group members.
    """
    num_members, (p, q) = len(block), threshold.as_integer_ratio()
    present_counts = shared_shingles["held"].to_numpy()
    absent_counts = block["size"][0].as_py() - shared_shingles["held"].to_numpy()
    diff_counts = np.minimum(present_counts, absent_counts)
    in_consensus = present_counts > absent_counts
    order = np.lexsort([shared_shingles["token"].to_numpy(), diff_counts])
    is_first = is_run_start(shared_shingles["token"].to_numpy()[order])
    token_ids = np.empty(len(shared_shingles), np.int64)
    token_ids[order], first_indices = np.cumsum(is_first) - 1, order[is_first]

    hashes, postings, offsets = build_shingle_index(
        block["text"].combine_chunks(), width
    )
    sizes = np.bincount(postings)
    shingle_rows = (
        pc.index_in(hashes, shared_shingles["shingle"])
        .fill_null(-1)
        .to_numpy()[segment_ids(offsets)]
    )
    postings = postings[shingle_rows >= 0]
    shingle_rows = shingle_rows[shingle_rows >= 0]
    consensus_overlaps = np.bincount(
        postings[in_consensus[shingle_rows]], minlength=num_members
    )
    slacks = (p + q) * (
        2 * consensus_overlaps - np.count_nonzero(in_consensus)
    ) - 2 * p * sizes

    consensus_entries = np.arange(num_members)[:, None] << 32 | np.flatnonzero(
        in_consensus[first_indices]
    )
    member_rows, diff_ids = np.divmod(
        np.setxor1d(postings << 32 | token_ids[shingle_rows], consensus_entries),
        1 << 32,
    )
    member_rows, diff_ids = (
        member_rows[is_shared := diff_counts[first_indices[diff_ids]] > 1],
        diff_ids[is_shared],
    )
    tokens = shared_shingles["token"].to_numpy()[first_indices[diff_ids]]
    weights = 2 * (p + q) * np.bincount(token_ids)[diff_ids]
    offsets, cumulative_weights = lengths_to_offsets(
        np.bincount(member_rows, minlength=num_members)
    ), lengths_to_offsets(weights)

    def compute_prefix_lengths(required_weights: np.ndarray) -> np.ndarray:
        """Count the tokens that could be each member's first shared token in a match, given the required weight."""
        return np.bincount(
            member_rows[
                cumulative_weights[offsets[member_rows + 1]] - cumulative_weights[:-1]
                >= required_weights[member_rows]
            ],
            minlength=num_members,
        )

    # An indexed member is only probed by members with equal or lower slack.
    # A probing member must match at least a `threshold` fraction of its own shingles.
    index_lengths = compute_prefix_lengths(-2 * slacks)
    probe_lengths = compute_prefix_lengths(
        2 * (p + q) * (-(-p * sizes // q) - consensus_overlaps)
    )
    return {
        "slack": slacks,
        "reach": slacks + np.diff(cumulative_weights[offsets]),
        "tokens": to_list_array(tokens, offsets),
        "weights": to_list_array(weights, offsets),
        "indexed": index_lengths,
        "probed": probe_lengths * (slacks < 0),
        "profile": [
            xxhash.xxh3_128_digest(np.append(*profile))
            for profile in zip(np.split(tokens, offsets[1:-1]), slacks)
        ],
    }


def _with_guaranteed_links(profiles: DataFrame, max_tasks: int) -> DataFrame:
    """Add ``sure`` (the copies matched by slack alone), ``hub`` (the match with the highest slack) and ``block``.

    Each window partition holds a group's distinct slacks, so its size is bounded by text length, not by row count.
    """
    histogram = profiles.groupBy("area", "slack").agg(
        count("*").alias("profiles"),
        F.sum("copies").alias("copies"),
        F.min("node").alias("node"),
        F.sum(when(col("indexed") > 0, col("load"))).alias("load"),
    )
    available_slack = histogram.selectExpr(
        "area", "slack AS level", "copies", "node", "load"
    )
    required_slack = histogram.selectExpr(
        "area", "-slack AS level", "slack", "profiles"
    )
    group_window = Window.partitionBy("area")
    cumulative_window = group_window.orderBy(desc("level"))
    match_summary = required_slack.unionByName(
        available_slack, allowMissingColumns=True
    ).select(
        "area",
        "slack",
        "profiles",
        F.sum("copies").over(cumulative_window).alias("sure"),
        first("node", ignorenulls=True).over(cumulative_window).alias("hub"),
        ceil(F.sum("load").over(group_window)).alias("blocks"),
    )
    match_summary = match_summary.filter("slack IS NOT NULL").coalesce(max_tasks)
    profiles = attach_summary(profiles, match_summary, ["area", "slack"], "profiles")
    return profiles.withColumn("block", pmod("home", "blocks"))


def _verify_candidate_links(
    probe_profiles: DataFrame, profiles: DataFrame, max_tasks: int
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for links that need shared differences. The lower-slack member is the probe side."""

    def explode_prefixes(df: DataFrame, length_column: str) -> DataFrame:
        """Emit a row per prefix token. ``reach`` assumes it is the first shared token and excludes earlier weights."""
        df = df.selectExpr(
            "*",
            "struct(slack, node) AS rank",
            f"posexplode(slice(tokens, 1, int({length_column})))",
        )
        reach = expr(
            "aggregate(slice(weights, 1, pos), reach, (rest, weight) -> rest - weight)"
        )
        return df.withColumns({"token": col("col"), "reach": reach})

    indexed_profiles = profiles.filter("indexed > 0")
    index = explode_prefixes(indexed_profiles, "indexed").groupBy(
        "area", "token", "block"
    )
    index = index.agg(
        F.min("slack").alias("least"),
        F.max("rank").alias("most"),
        F.max("reach").alias("best_reach"),
    )
    probes = explode_prefixes(probe_profiles, "probed").drop("block")
    candidate_filter = "most > rank AND slack + least < 0 AND slack + best_reach >= 0 AND reach + most.slack >= 0"
    block_probes = (
        probes.join(index, ["area", "token"])
        .filter(candidate_filter)
        .select("area", "block", "node", "load")
    )
    block_probes = materialize(block_probes.distinct().coalesce(max_tasks), "visits")

    # Replicate a heavily probed block across several tiles, each handling one block's worth of probes.
    block_stats = block_probes.groupBy("area", "block").agg(
        count("*").alias("guests"), ceil(F.sum("load")).alias("tiles")
    )
    block_stats = block_stats.coalesce(max_tasks)
    tile_probes = attach_summary(
        block_probes, block_stats, ["area", "block"], "guests"
    ).selectExpr(
        "area",
        "block",
        "node",
        "pmod(xxhash64(node, block), tiles) AS tile",
        "true AS is_guest",
    )
    (tile_count,) = block_stats.agg(F.sum("tiles")).first()
    profile_columns = ["node", "copies", "slack", "tokens", "weights"]
    indexed_profiles = indexed_profiles.join(block_stats, ["area", "block"])
    indexed_profiles = indexed_profiles.selectExpr(
        "area",
        "block",
        *profile_columns,
        "explode(sequence(0, tiles - 1)) AS tile",
        "false AS is_guest",
    )
    tiles = tile_probes.join(profiles.select(profile_columns), "node").unionByName(
        indexed_profiles
    )
    return (
        tiles.groupBy("area", "block", "tile")
        .applyInArrow(_compare_tile, LINKS_SCHEMA)
        .coalesce(tile_count or 1)
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    tokens = tile["tokens"].combine_chunks()
    is_probe = tile["is_guest"].to_numpy()
    _, first_indices, columns = np.unique(
        tokens.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    weights = tile["weights"].combine_chunks().flatten().to_numpy()[first_indices]
    column_order = stable_argsort(columns)
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    overlaps = compute_weighted_overlaps(
        columns[column_order],
        segment_ids(list_offsets(tokens))[column_order],
        weights,
        probe_rows,
        indexed_rows,
    )
    slacks = tile["slack"].to_numpy()
    nodes = tile["node"].to_numpy()
    slack_sums = slacks[indexed_rows] + slacks[probe_rows, None]
    slack_diffs = slacks[indexed_rows] - slacks[probe_rows, None]
    probe_ranks_lower = np.where(
        slack_diffs == 0, nodes[indexed_rows] > nodes[probe_rows, None], slack_diffs > 0
    )
    matches = np.nonzero(
        probe_ranks_lower & (slack_sums < 0) & (slack_sums + overlaps >= 0)
    )
    return build_link_rows(tile, probe_rows[matches[0]], indexed_rows[matches[1]])
