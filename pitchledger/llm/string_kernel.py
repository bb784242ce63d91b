"""Subsequence kernels on Arrow arrays of arbitrary-length byte strings.

See Lodhi et al., "Text classification using string kernels" (2002). Two strings are similar if they share three-byte
subsequences, which need not be contiguous. Each skipped byte multiplies the weight of a match by ``DECAY``. Start and
end markers are treated as ordinary bytes, and the kernel is normalised.

Normalisation lets padding dilute a match, so ``containment_scores`` also provides unnormalised, highest-order features
that measure how compactly a string contains an entire pattern as a subsequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm.words import lengths_to_offsets, concat_ranges

DECAY = 0.7

_SUBSEQUENCE_SPACE_SIZE = 1 << 24
_STRING_BATCH_SIZE = 256
# Up to this length, enumerating subsequences in batches is faster than the recurrence. Both methods are exact.
_MAX_ENUMERATED_BYTES = 32
# Chunk size and overlap for the recurrence, in bytes. Beyond the overlap, `DECAY` puts weights below rounding error.
_STRETCH, _MARGIN = 4096, 128


def kernel_matrix(strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel matrix, with one row per string and one column per landmark."""
    vocab = np.unique(
        np.concatenate(
            [codes.ravel() for _, codes, _, _ in _extract_subsequences(landmarks)]
        )
    )
    code_to_column = np.zeros(_SUBSEQUENCE_SPACE_SIZE, np.int32)
    code_to_column[vocab] = np.arange(1, len(vocab) + 1)

    def iter_features(inputs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, codes, weights, norms in _extract_subsequences(inputs):
            indices = code_to_column[codes] + np.arange(len(rows)) * (len(vocab) + 1)
            totals = np.bincount(
                indices.ravel(),
                np.outer(weights, 1 / norms).ravel(),
                len(rows) * (len(vocab) + 1),
            )
            yield rows, totals.reshape(len(rows), -1)[:, 1:].astype(np.float32)

    landmark_features = np.empty((len(landmarks), len(vocab)), np.float32)
    for rows, features in iter_features(landmarks):
        landmark_features[rows] = features
    matrix = np.empty((len(strings), len(landmarks)), np.float32)
    for rows, features in iter_features(strings):
        matrix[rows] = features @ landmark_features.T
    return matrix


class KernelSum:
    """Evaluate ``kernel_matrix(strings, landmarks) @ coefficients`` in time independent of the landmark count."""

    def __init__(self, landmarks: pa.Array, coefficients: np.ndarray) -> None:
        self._weight_of = np.zeros(_SUBSEQUENCE_SPACE_SIZE, np.float32)
        for rows, codes, weights, norms in _extract_subsequences(landmarks):
            np.add.at(
                self._weight_of,
                codes,
                np.outer(weights, coefficients[rows] / norms).astype(np.float32),
            )

    def __call__(self, strings: pa.Array) -> np.ndarray:
        scores = np.empty(len(strings))
        for rows, codes, weights, norms in _extract_subsequences(strings):
            scores[rows] = weights @ self._weight_of.take(codes) / norms
        return scores


def containment_scores(
    strings: pa.Array, patterns: Sequence[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pattern, yield the row indices and scores of the non-empty strings that contain it as a subsequence.

    The score is ``DECAY`` raised to the mean gap of the shortest match. Dynamic programming tracks the latest start
    of each pattern prefix at every position.
    """
    data, offsets = flatten_string_bytes(strings)
    byte_masks = np.uint64(1) << (np.arange(256, dtype=np.uint64) % 61)
    string_masks = np.bitwise_or.reduceat(byte_masks[data], offsets[:-1])
    for pattern in patterns:
        pattern_mask = np.bitwise_or.reduce(byte_masks[list(pattern)])
        rows = np.flatnonzero(string_masks & pattern_mask == pattern_mask)
        lengths = offsets[rows + 1] - offsets[rows]
        candidate_bytes = data[concat_ranges(offsets[rows], lengths)]
        row_starts = lengths_to_offsets(lengths)[:-1]
        latest_starts = pos = np.arange(len(candidate_bytes))
        for byte in pattern:
            starts = np.where(candidate_bytes == byte, latest_starts, -1)
            latest_starts = np.maximum.accumulate(np.append(-1, starts))[:-1]
        spans = np.minimum.reduceat(
            np.where(starts >= np.repeat(row_starts, lengths), pos - starts, np.inf),
            row_starts,
        )
        n_gaps = len(pattern) - 1
        yield rows[spans < np.inf], DECAY ** (
            (spans[spans < np.inf] - n_gaps) / max(n_gaps, 1)
        )


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    data = np.frombuffer(b"".join(strings.to_numpy(zero_copy_only=False)), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(strings).to_numpy())


def _extract_subsequences(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, codes, weights, norms)`` for each batch of equal-length strings.

    ``codes`` has one column of encoded subsequences per string, and ``weights`` has one entry per row of ``codes``.
    """
    data, offsets = flatten_string_bytes(strings)
    lengths = np.diff(offsets)
    for row in np.flatnonzero(lengths > _MAX_ENUMERATED_BYTES):
        codes, weights = _subsequences_by_recurrence(
            np.concatenate([[0], data[offsets[row] : offsets[row + 1]], [1]])
        )
        yield np.array([row]), codes[:, None], weights, np.linalg.norm(
            weights, keepdims=True
        )
    for length in np.unique(lengths[lengths <= _MAX_ENUMERATED_BYTES]):
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        weights = DECAY ** (third - first - 2.0)
        pos = np.arange(length + 2)
        decays = np.tril(DECAY ** (pos[:, None] - pos - 1.0), -1).astype(np.float32)
        same_length_rows = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length_rows), _STRING_BATCH_SIZE):
            rows = same_length_rows[start : start + _STRING_BATCH_SIZE]
            padded = np.ones((len(rows), length + 2), np.uint8)
            padded[:, 0], padded[:, 1:-1] = 0, data[offsets[rows, None] + pos[:length]]
            # Self-kernel: for each middle-byte match, multiply the decayed matches before and after it, then sum.
            matches = (padded[:, :, None] == padded[:, None, :]).astype(np.float32)
            sq_norms = np.einsum(
                "sij,sij,sij->s",
                decays @ matches @ decays.T,
                matches,
                decays.T @ matches @ decays,
            )
            columns = padded.T.astype(np.int32, order="C")
            codes = (columns << 16)[first] | (columns << 8)[second] | columns[third]
            yield rows, codes, weights, np.sqrt(sq_norms)


def _subsequences_by_recurrence(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a string's distinct subsequences and their weights in time linear in its length.

    Each position acts as a middle byte and contributes the outer product of the decayed symbol counts on either side.
    """

    def compute_decayed_counts(symbols: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(symbols), len(alphabet)))
        counts[np.arange(1, len(symbols)), symbols[:-1]] = 1
        for shift in 1 << np.arange(_MARGIN.bit_length() - 1):
            counts[shift:] += DECAY**shift * counts[:-shift]
        return counts

    alphabet, symbol_ids = np.unique(padded, return_inverse=True)
    weights = np.zeros((len(alphabet),) * 3)
    for start in range(0, len(symbol_ids), _STRETCH):
        overlap = min(start, _MARGIN)
        window = symbol_ids[start - overlap : start + _STRETCH + _MARGIN]
        chunk = symbol_ids[start : start + _STRETCH]
        counts_before = compute_decayed_counts(window)
        counts_after = compute_decayed_counts(window[::-1])[::-1]
        for middle in np.unique(chunk):
            pos = np.flatnonzero(chunk == middle) + overlap
            weights[middle] += counts_before[pos].T @ counts_after[pos]
    second, first, third = alphabet[np.array(np.nonzero(weights))]
    return first << 16 | second << 8 | third, weights[weights != 0]
