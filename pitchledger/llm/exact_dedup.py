"""Exact deduplication by progressive refinement, using only Spark's built-in functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Documents are
grouped by length and then by prefix hash, and only the remaining duplicate candidates are read again to compute a
SHA-256 digest of the full text. These passes shuffle only a few numbers per document, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pitchledger.llm.frames import (
    id_filter,
    tiebreaker_key,
    unique_column_name,
    with_filter_flag,
)
from pitchledger.operators.grouping import attach_summary, first_per_group
from pitchledger.sources.scratch import materialize

PREFIX_CHARACTERS = 128


def normalised_text() -> Column:
    """Return the ``text`` column with whitespace runs collapsed to one space and nulls replaced by empty strings."""
    # The pattern skips single spaces to avoid a replacement for nearly every word.
    return regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")


def mark_exact_copies(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Add ``keep_id`` (the smallest id in the row's duplicate group), ``group_size`` and ``kept``.

    Null ids sort last. Rows with the same id and text as the kept row are all counted and all marked ``kept``.
    """
    flag_col, digest_col, min_id_col, size_col = (
        unique_column_name(documents, name)
        for name in ("survives", "digest", "lowest", "size")
    )
    hashed = _flag_duplicate_candidates(
        documents, prefix_characters, flag_col
    ).withColumn(
        # Give non-candidates a join key that matches no digest. A null key would skew them all into one partition.
        digest_col,
        when(col(flag_col), _digest()).otherwise(
            xxhash64("doc_id").cast("string").cast("binary")
        ),
    )
    duplicate_groups = (
        hashed.filter(flag_col)
        .groupBy(digest_col)
        .agg(F.min("doc_id").alias(min_id_col), count("*").alias(size_col))
        .filter(col(size_col) > 1)
    )
    return (
        attach_summary(hashed, duplicate_groups, [digest_col], size_col, "left")
        .withColumns(
            {
                "keep_id": coalesce(min_id_col, "doc_id"),
                "group_size": coalesce(size_col, lit(1)),
            }
        )
        .withColumn("kept", expr("keep_id <=> doc_id"))
        .drop(flag_col, digest_col, min_id_col, size_col)
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Keep exactly one row per duplicate group (smallest id, nulls last), even when entire rows are repeated."""
    flag_col, digest_col, row_col = (
        unique_column_name(documents, name)
        for name in ("survives", "digest", "whole_row")
    )
    flagged = _flag_duplicate_candidates(documents, prefix_characters, flag_col)
    sort_key = struct(
        col("doc_id").isNull(), "doc_id", xxhash64("text"), tiebreaker_key(documents)
    )
    candidates = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .select(_digest(), sort_key, struct("*"))
        .toDF(digest_col, "rank", row_col)
    )
    deduplicated = first_per_group(candidates, [digest_col], ["rank"]).select(
        f"{row_col}.*"
    )
    return flagged.filter(~col(flag_col)).drop(flag_col).union(deduplicated)


def _flag_duplicate_candidates(
    documents: DataFrame, prefix_characters: int, flag_col: str
) -> DataFrame:
    """Flag rows with the same length and prefix as another row. A false positive only costs an extra digest."""
    keys = documents.select("doc_id", normalised_text().alias("text")).select(
        "doc_id",
        octet_length("text").alias("length"),
        xxhash64(substring("text", 1, prefix_characters)).alias("prefix_hash"),
    )
    candidates = materialize(keys, "copy-keys")
    for group_cols in (["length"], ["length", "prefix_hash"]):
        duplicate_keys = (
            candidates.groupBy(*group_cols)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = attach_summary(
            candidates, duplicate_keys, group_cols, "size"
        ).drop("size")
    return with_filter_flag(documents, id_filter(candidates), flag_col)


def _digest() -> Column:
    return unhex(sha2(normalised_text(), 256))
