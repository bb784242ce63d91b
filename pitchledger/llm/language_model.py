"""An interpolated modified Kneser-Ney n-gram model, trained in Spark without pruning and memory-mapped for scoring.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998). Training takes one
shuffle to count words and one per order, from highest to lowest. Each aggregated n-gram contributes 1 to its suffix,
giving the continuation counts, and its own count to its context, giving the interpolation weights. Every aggregation
is a sum keyed by n-gram, so no task ever holds all the continuations of a frequent word.

Texts are tokenised on ASCII whitespace, with A to Z lower-cased and an end token appended.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from pitchledger.llm.frames import make_text_udf, with_fields
from pitchledger.llm.hash_arrays import HashArrays, MappedArrays, downcast_unsigned
from pitchledger.llm.packed_counts import (
    Counts,
    Routing,
    count_texts,
    sum_shards,
    total_tallies,
)
from pitchledger.llm.words import (
    lengths_to_offsets,
    hash_columns,
    concat_ranges,
    mix64,
    stable_argsort,
    split_words,
    sums,
    iter_text_slices,
)
from pitchledger.sources import files
from pitchledger.sources.scratch import new_scratch_path

# Token ids. Unknown words get id 0, which the vocabulary returns for missing keys.
_START, _FIRST_WORD = 1, 2
# The end token uses the hash of an empty word.
_END_HASH = mix64(np.zeros(1, np.uint64))
_SCORE_BATCH_BYTES = 2 << 20
# Each order writes one file (about 300 MB) per `_FILE_TOKENS` tokens. Small models use more files for parallel writes.
_FILE_TOKENS, _WRITING_TASKS = 64_000_000, 32


class NgramStats(NamedTuple):
    """Statistics for one order: total count, distinct n-grams, and the number of n-grams with counts 1 to 4."""

    total: int
    distinct: int
    once: int
    twice: int
    three_times: int
    four_times: int

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+, or 0, 0.5, 1 and 1.5 if there is too little data."""
        count_of_counts = np.array(self[2:], np.float64)
        if count_of_counts.all():
            counts = np.arange(1, 4)
            estimates = (
                counts
                - (counts + 1)
                * count_of_counts[0]
                / (count_of_counts[0] + 2 * count_of_counts[1])
                * count_of_counts[1:]
                / count_of_counts[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.arange(4) / 2


@dataclasses.dataclass(frozen=True)
class KneserNeyModel:
    """A model's array location and summary statistics. ``tallies`` has one ``NgramStats`` per order, starting at 1."""

    folder: str
    vocabulary_shards: int
    shards: int
    train_tokens: int
    distinct_tokens: int
    tallies: Sequence[Sequence[int]]


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    location: str | None = None,
    shard_tokens: int = 10**6,
    fan_out: int = 1024,
) -> KneserNeyModel:
    """Count every n-gram of every ``text`` into a new folder of ``location``, by default in ``spark.checkpoint.dir``.

    A task sums the n-grams of about ``shard_tokens`` tokens at a time. Each further factor of ``fan_out`` in the number
    of such shards costs one more shuffle per order. Executors reach the folder through PyArrow.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("the order must be at least 1, and the fan-out at least 2")
    spark = documents.sparkSession
    location = files.absolute_path(
        spark, location or new_scratch_path(spark, "language-model")
    )
    folder = files.unique_path(location, "arrays")

    # Map-side aggregation is effective for words, so one vocabulary shard covers several n-gram shards' worth of text.
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    vocabulary = _vocabulary(folder, math.ceil(text_bytes / (32 * shard_tokens)))
    routing = Routing(vocabulary.shards, fan_out)
    blocks = count_texts(documents, _count_words, routing)
    word_stats = NgramStats(
        *total_tallies(
            sum_shards(
                blocks,
                1,
                1,
                partial(_assign_word_ids, routing.shards),
                vocabulary,
                routing,
            )
        )
    )

    routing = Routing(
        shards := math.ceil(max(word_stats.total, 1) / shard_tokens), fan_out
    )
    blocks = count_texts(
        documents, partial(_count_ngrams, MappedArrays(vocabulary), order), routing
    )
    for length, arrays in reversed(
        list(
            enumerate(
                _ngram_hash_arrays(folder, order, shards, word_stats.total), start=1
            )
        )
    ):
        blocks = sum_shards(
            blocks, length, arrays.columns, _derive_lower_order_counts, arrays, routing
        )
    stats_by_order = np.reshape(total_tallies(blocks), (order, -1))[::-1].tolist()

    model = KneserNeyModel(
        folder,
        vocabulary.shards,
        shards,
        word_stats.total,
        word_stats.distinct,
        stats_by_order,
    )
    files.publish_version(
        spark,
        location,
        files.latest_version(spark, location) + 1,
        dataclasses.asdict(model),
    )
    return model


def load_language_model(spark: SparkSession, location: str) -> KneserNeyModel:
    """Load the latest model version from ``location``."""
    return KneserNeyModel(
        **files.read_version(spark, location, files.latest_version(spark, location))
    )


def score_texts(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``score``, the model's log10 probability of the whole text, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under a
    unigram model with add-0.5 smoothing. All unknown words share one probability. An empty text contains only the end
    token, and a model trained on no rows scores every text 0.
    """

    def open_arrays() -> tuple[MappedArrays, list[MappedArrays]]:
        ngrams = _ngram_hash_arrays(
            model.folder, len(model.tallies), model.shards, model.train_tokens
        )
        return MappedArrays(_vocabulary(model.folder, model.vocabulary_shards)), list(
            map(MappedArrays, ngrams)
        )

    def score_batch(
        arrays: tuple[MappedArrays, list[MappedArrays]], texts: pa.Array
    ) -> dict[str, Any]:
        vocabulary, ngrams = arrays
        hashes, offsets = _hash_tokens(texts)
        counts, token_ids = vocabulary.lookup(hash_columns([hashes]))
        frequencies = (counts + np.float64(0.5)) / (
            model.train_tokens + 0.5 * (model.distinct_tokens + 1)
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": sums(counts > 0, offsets).astype(np.int64),
            "base_score": sums(np.log10(frequencies), offsets),
            "score": sums(
                np.log10(_interpolate_probabilities(model, ngrams, token_ids, offsets)),
                offsets,
            ),
        }

    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = with_fields(
        documents,
        make_text_udf(score_batch, schema, open_arrays, _SCORE_BATCH_BYTES)("text"),
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _interpolate_probabilities(
    model: KneserNeyModel,
    ngrams: Sequence[MappedArrays],
    token_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Starting from a uniform distribution, interpolate each order with the one below wherever its context is known."""
    padded, positions = _pad_with_start_tokens(token_ids, offsets, len(ngrams))
    unigram_stats = NgramStats(*model.tallies[0])
    context_stats = np.array(
        [
            [unigram_stats.total],
            [unigram_stats.once],
            [unigram_stats.twice],
            [unigram_stats.distinct - unigram_stats.once - unigram_stats.twice],
        ]
    )
    probabilities = np.full(len(token_ids), 1 / (model.distinct_tokens + 1))
    hashes = np.zeros(len(padded), np.uint64)
    for arrays, stats in zip(ngrams, model.tallies):
        hashes = mix64(np.roll(hashes, 1) ^ padded)
        ngram_values = arrays.lookup(hashes)
        counts, discounts = ngram_values[0, positions], NgramStats(*stats).discounts()
        backoff_mass = sum(
            discount * continuations
            for discount, continuations in zip(discounts[1:], context_stats[1:])
        )
        smoothed_counts = (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
        )
        np.divide(
            smoothed_counts,
            context_stats[0],
            out=probabilities,
            where=context_stats[0] > 0,
        )
        context_stats = ngram_values[1:].take(positions - 1, axis=1)
    return probabilities


def _vocabulary(folder: str, shards: int) -> HashArrays:
    return HashArrays(
        f"{folder}/words", 2, shards, math.ceil(shards / _WRITING_TASKS), key_bits=64
    )


def _ngram_hash_arrays(
    folder: str, order: int, shards: int, num_tokens: int
) -> list[HashArrays]:
    shards_per_file = math.ceil(shards / max(num_tokens / _FILE_TOKENS, _WRITING_TASKS))
    column_counts = enumerate([5] * (order - 1) + [1], start=1)
    return [
        HashArrays(f"{folder}/{length}-grams", count, shards, shards_per_file)
        for length, count in column_counts
    ]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = [], []
    for text_slice in iter_text_slices(texts):
        words = split_words(texts[text_slice])
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_HASH))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _pad_with_start_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original tokens' new positions."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(padded_offsets[:-1] + order - 1, lengths)
    padded = np.full(padded_offsets[-1], _START, token_ids.dtype)
    padded[positions] = token_ids
    return padded, positions


def _count_words(texts: pa.Array) -> Counts:
    word_counts = pa.array(_hash_tokens(texts)[0]).value_counts()
    return Counts(
        [word_counts.field("values").to_numpy()],
        [downcast_unsigned(word_counts.field("counts").to_numpy())],
    )


def _assign_word_ids(
    shards: int, shard: int, words: Counts
) -> tuple[Sequence[np.ndarray], list[int], None]:
    """Assign word ids, giving frequent words the lowest so that blocks compress well.

    Ids are interleaved across shards, which avoids a global sort.
    """
    (counts,) = words.values
    token_ids = np.empty(len(counts), np.int64)
    token_ids[stable_argsort(counts)[::-1]] = (
        _FIRST_WORD + shard + shards * np.arange(len(counts))
    )
    return [counts, downcast_unsigned(token_ids)], _compute_ngram_stats(counts), None


def _count_ngrams(vocabulary: MappedArrays, order: int, texts: pa.Array) -> Counts:
    hashes, offsets = _hash_tokens(texts)
    encoded = pa.array(hashes).dictionary_encode()
    _, token_ids = vocabulary.lookup(hash_columns([encoded.dictionary.to_numpy()]))
    padded, positions = _pad_with_start_tokens(
        token_ids[encoded.indices.to_numpy()], offsets, order
    )
    return Counts(
        [padded[positions - lag] for lag in reversed(range(order))],
        [np.ones(len(positions), np.uint8)],
    )


def _derive_lower_order_counts(
    _shard: int, ngrams: Counts
) -> tuple[Sequence[np.ndarray], list[int], Counts | None]:
    """Return a shard's values unchanged, its statistics, and the five count columns for the next lower order.

    The first column is the n-gram's own count. The rest describe it as a context: the total count of its
    continuations, and the number of continuations with a count of 1, 2 and 3+.
    """
    is_observed = ngrams.values[0] > 0
    counts = ngrams.values[0][is_observed]
    words = [column[is_observed] for column in ngrams.keys]
    if len(words) == 1:
        return ngrams.values, _compute_ngram_stats(counts), None
    zeros = np.zeros(len(counts), np.uint8)
    suffix_columns = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    context_columns = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    columns = [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]
    return (
        ngrams.values,
        _compute_ngram_stats(counts),
        Counts(columns[: len(words) - 1], columns[len(words) - 1 :]),
    )


def _compute_ngram_stats(counts: np.ndarray) -> list[int]:
    return [
        int(counts.sum()),
        len(counts),
        *(int(np.count_nonzero(counts == count)) for count in range(1, 5)),
    ]
