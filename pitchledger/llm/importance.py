"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data selection for language models via importance resampling" (2023). Two bag-of-n-grams models are
fitted on hashed unigrams and bigrams, one on the target corpus and one on the raw corpus. A document's importance
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the
top k samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, struct, when

from pitchledger.llm.frames import make_text_udf, uniform_draw, with_fields
from pitchledger.llm.words import (
    hash_columns,
    segment_ids,
    split_words,
    iter_text_slices,
)
from pitchledger.operators.grouping import value_ranks
from pitchledger.sources.scratch import materialize

# The models are collected to the driver and broadcast, so cap each at 32 MB.
MAX_BUCKETS = 1 << 22


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``target`` to its probability in ``raw``.

    The target model is smoothed towards the raw model, so a target without words yields equal weights.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
    raw_counts = _bucket_counts(raw, buckets) + 1
    raw_model = raw_counts / raw_counts.sum()
    target_counts = _bucket_counts(target, buckets) + buckets * raw_model
    return np.log(target_counts / target_counts.sum() / raw_model)


def resample(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a ``share`` of the documents that contain words. Return one row per input row with only these columns:

    - ``doc_id``, ``n_words`` and ``log_weight`` (the log ratio of the whole text).
    - ``score``: the log ratio per word. Comparable across text lengths, but not used for sampling.
    - ``gumbel_key``: the log weight plus noise determined by the seed, id and text. Null if the text has no words.
    - ``selected``: true for the highest keys. Duplicate rows tie, and all rows tied at the cutoff are selected.
    """
    keys, is_selected = _compute_gumbel_top_k(documents, log_ratios, share, seed)
    return keys.withColumn("selected", is_selected)


def sample_documents(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return the input rows that ``resample`` selects. Weights are recomputed to avoid shuffling the texts."""
    _, is_selected = _compute_gumbel_top_k(documents, log_ratios, share, seed)
    wrapped = documents.select("doc_id", "text", struct("*").alias("document"))
    return (
        _with_gumbel_keys(wrapped, log_ratios, seed)
        .filter(is_selected)
        .select("document.*")
    )


def _compute_gumbel_top_k(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int
) -> tuple[DataFrame, Column]:
    """Return each row's weights and Gumbel key, and a predicate that selects the top-k keys."""
    if not 0 <= share <= 1:
        raise ValueError("the share must be from 0 to 1")
    keyed = _with_gumbel_keys(documents.select("doc_id", "text"), log_ratios, seed)
    keys = materialize(keyed.drop("text"), "importance")
    # Find the k-th highest key from counts per value range, to avoid collecting k rows or a single-partition sort.
    ranks = value_ranks(keys.filter("gumbel_key IS NOT NULL"), [], "gumbel_key")
    is_selected = expr("group_rows - below - ties") < F.round(share * col("group_rows"))
    (cutoff,) = ranks.filter(is_selected).agg(F.min("gumbel_key")).first()
    return keys, (col("gumbel_key") >= lit(cutoff)).eqNullSafe(True)


def _with_gumbel_keys(
    documents: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)
    weight_udf = make_text_udf(
        _log_weights, "n_words long, log_weight double", lambda: broadcast_ratios.value
    )
    noise = -log(-log(uniform_draw(lit(seed), col("doc_id"), col("text"))))
    scored = with_fields(documents, weight_udf("text")).withColumn(
        "score", expr("log_weight / greatest(n_words, 1)")
    )
    return scored.withColumn(
        "gumbel_key", when(col("n_words") > 0, col("log_weight") + noise)
    )


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram, and the word count of each text."""
    words = split_words(texts)
    hashes = words.hashes()
    rows = segment_ids(words.bounds)
    same_text = rows[1:] == rows[:-1]
    hashes = np.append(hashes, hash_columns([hashes[:-1], hashes[1:]])[same_text])
    return (
        ((hashes >> 32) * buckets >> 32).view(np.int64),
        np.append(rows, rows[1:][same_text]),
        np.diff(words.bounds),
    )


def _bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    _extract_hashed_features(batch["text"][text_slice], buckets)[0],
                    minlength=buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_buckets, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _log_weights(log_ratios: np.ndarray, texts: pa.Array) -> dict[str, Any]:
    features, rows, word_counts = _extract_hashed_features(texts, len(log_ratios))
    return {
        "n_words": word_counts,
        "log_weight": np.bincount(rows, log_ratios[features], len(texts)),
    }
