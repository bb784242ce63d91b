"""Self-join documents on the Jaccard similarity of their word shingles and cluster the near-duplicates.

Documents with identical words are first deduplicated into one shingle set. The chosen-path search then connects the
sets into candidate groups (the ``area`` column). Only candidate texts are fetched and verified exactly: small groups
by brute force, large ones as described in ``jaccard_groups``. There are therefore no false positives, and no false
negatives within a group.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle width forms a single
shingle, so null and blank texts are duplicates of one another.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    first,
    inline,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from pitchledger.llm.chosen_path import (
    ChosenPathSettings,
    find_candidate_edges,
    compute_minhash_sketches,
)
from pitchledger.llm.frames import (
    id_filter,
    tiebreaker_key,
    prefilter_by_id,
    make_text_udf,
    unique_column_name,
    with_filter_flag,
)
from pitchledger.llm.jaccard_groups import find_filtered_links
from pitchledger.llm.jaccard_tiles import (
    LINKS_SCHEMA,
    block_load,
    build_link_rows,
    compute_jaccard_similarities,
)
from pitchledger.llm.words import hash_shingles, split_words
from pitchledger.operators.graph import connected_components
from pitchledger.operators.grouping import attach_summary, first_per_group
from pitchledger.sources.scratch import materialize

SHINGLE_WORDS = 5
BLOCK_BYTES = 2 << 20


def jaccard_classes(
    documents: DataFrame,
    search: ChosenPathSettings = ChosenPathSettings(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row with only ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    ``n_links`` counts the other rows at or above the similarity threshold, including duplicate texts and rows. A class
    is a connected component of the links, identified by its smallest ``doc_id`` (nulls last). That document and its
    duplicate rows are marked ``kept``. Each task compares about twice ``block_bytes`` of text at a time.
    """
    classes = _classes(documents, search, width, block_bytes, count_links=True)
    return classes.selectExpr(
        "identity.doc_id", "keeper.doc_id AS class_id", "class_size", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPathSettings = ChosenPathSettings(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` class, even with duplicate rows, preserving the input columns."""
    classes = _classes(documents, search, width, block_bytes, count_links=False)
    duplicates = materialize(
        classes.filter("class_size > 1").select("identity.doc_id", "identity", "kept"),
        "rivals",
    )
    flag_column = unique_column_name(documents, "has_rival")
    flagged = with_filter_flag(documents, id_filter(duplicates), flag_column)
    candidates = (
        flagged.filter(flag_column)
        .drop(flag_column)
        .select(_document_key(), tiebreaker_key(documents), struct("*"))
    )
    candidates = first_per_group(
        candidates.toDF("identity", "rank", "whole_row"), ["identity"], ["rank"]
    )
    deduplicated = candidates.join(
        duplicates.filter("NOT kept").select("identity").distinct(),
        "identity",
        "left_anti",
    )
    return (
        flagged.filter(~col(flag_column))
        .drop(flag_column)
        .union(deduplicated.select("whole_row.*"))
    )


def find_exact_links(
    members: DataFrame,
    threshold: float,
    width: int,
    block_bytes: int,
    count_links: bool,
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the links within each candidate group, using shingles of ``width`` words.

    ``members`` has the columns ``(area, node, copies, text, lowest)``. ``lowest`` is a set's minimum shingle hash,
    which similar sets tend to share. It only affects partitioning.
    """

    def compare_all_pairs(group: pa.Table) -> pa.Table:
        rows = np.arange(len(group))
        is_link = (
            compute_jaccard_similarities(
                group["text"].combine_chunks(), rows, rows, width
            )
            >= threshold
        )
        return build_link_rows(group, *np.nonzero(np.triu(is_link, 1)))

    members = materialize(
        members.withColumn("load", block_load(octet_length("text"), block_bytes)),
        "areas",
    )
    group_stats = members.groupBy("area").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("blocks")
    )
    members = attach_summary(
        members, group_stats.filter("blocks > 1"), ["area"], "size", "left"
    )
    links = (
        members.filter("blocks IS NULL")
        .groupBy("area")
        .applyInArrow(compare_all_pairs, LINKS_SCHEMA)
    )
    large_groups = members.filter("blocks > 1")
    (max_tasks,) = large_groups.agg(ceil(F.sum("load"))).first()
    return (
        links.union(
            find_filtered_links(
                large_groups, threshold, width, block_bytes, count_links, max_tasks
            )
        )
        if max_tasks
        else links
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts the one to keep first."""
    text_hash = xxhash64("text").alias("text_hash")
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", text_hash).alias(
        "identity"
    )


def _classes(
    documents: DataFrame,
    search: ChosenPathSettings,
    width: int,
    block_bytes: int,
    count_links: bool,
) -> DataFrame:
    documents = documents.select("doc_id", "text")
    signature_udf = make_text_udf(
        _embed, "digest binary, sketch binary, lowest long", lambda: width
    )
    signatures = materialize(
        documents.select(_document_key(), inline(array(signature_udf("text")))),
        "sketches",
    )
    shingle_sets = materialize(
        signatures.groupBy("digest", "lowest")
        .agg(
            count("*").alias("copies"),
            F.min("identity").alias("identity"),
            first("sketch").alias("sketch"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "sets",
    )

    groups = connected_components(
        find_candidate_edges(shingle_sets, search)
    ).withColumnRenamed("component", "area")
    candidates = materialize(
        groups.join(
            shingle_sets.select("node", "copies", "identity", "lowest"), "node"
        ),
        "candidates",
    )
    texts = prefilter_by_id(documents, candidates.select("identity.doc_id")).select(
        _document_key(), "text"
    )
    members = candidates.join(texts.dropDuplicates(["identity"]), "identity").drop(
        "identity"
    )
    links = materialize(
        find_exact_links(members, search.threshold, width, block_bytes, count_links),
        "links",
    )

    linked_sets = materialize(
        shingle_sets.join(
            connected_components(links.selectExpr("node AS left", "hub AS right")),
            "node",
            "left",
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .selectExpr(
            "digest",
            "copies",
            "identity",
            "coalesce(component, node) AS class",
            "n_links",
        ),
        "linked-sets",
    )
    classes = linked_sets.groupBy("class").agg(
        F.min("identity").alias("keeper"), F.sum("copies").alias("class_size")
    )
    classes_by_digest = attach_summary(
        linked_sets.drop("identity"), classes, ["class"], "class_size"
    )
    return attach_summary(
        signatures.drop("sketch"), classes_by_digest, ["digest"], "copies", "left"
    ).selectExpr(
        "identity",
        "coalesce(keeper, identity) AS keeper",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(keeper = identity, true) AS kept",
    )


def _embed(width: int, texts: pa.Array) -> dict[str, Any]:
    hashes, offsets = hash_shingles(split_words(texts), width)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    min_hashes = np.minimum.reduceat(hashes.view(np.int64), offsets[:-1])
    return {
        "digest": digests,
        "sketch": compute_minhash_sketches(hashes, offsets),
        "lowest": min_hashes,
    }
