"""An FM-index for batched phrase search over one corpus shard.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree is stored level
by level, as in Claude and Navarro, "The wavelet matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from pitchledger.llm.words import lengths_to_offsets, stable_argsort, is_run_start


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bit_masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bit_masks
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit. Each level stably partitions the symbols, zeros first.

    The levels go from the lowest bit to the highest, so the leaves are in symbol order, and the position reached at the
    bottom is the number of smaller symbols plus the symbol's rank: the last-to-first (LF) mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level using its entry in ``symbols``, or the stored symbol if omitted."""
        for bit, level in enumerate(self._levels):
            ranks = level.rank(positions)
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over a sequence of positive integers. Every ``sample_rate``-th sequence position is sampled."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start:start + length]``. Its symbols must all be indexed.

        Returns the start and exclusive end rows of the suffix array range that matches each phrase.
        """
        rows = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            previous_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows[:, active] = self._preceding.descend(rows[:, active], previous_symbols)
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``symbols`` must end in a unique zero sentinel."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(rows):
        sort_indices = stable_argsort(keys)
        order[rows] = suffixes = suffixes[sort_indices]
        is_group_start = is_run_start(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
