"""A double-array trie of integer sequences (Aoe, "An efficient digital search algorithm by using a double-array
structure", 1989).

Each node occupies a slot. Its child for a label is at ``base[node] + label``, provided ``check`` there equals the node.
Sequence ``s`` is ``labels[bounds[s]:bounds[s + 1]]``. All sequences are processed together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pitchledger.llm.words import is_run_start

ROOT, ABSENT = 0, -1

_FREE, _NO_PARENT = -2, -3
_SLOTS_TRIED_AT_ONCE = 256


class DoubleArray:
    """A double-array trie built from a batch of sequences. Smaller labels leave fewer slots unused."""

    def __init__(self, labels: np.ndarray, bounds: np.ndarray) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, _NO_PARENT)
        self._next_single = self._next_family = 1
        alphabet_size = int(labels.max(initial=0)) + 1
        nodes = np.full(len(bounds) - 1, ROOT)
        for sequences, positions in levels(bounds):
            self._add_edges(
                *np.divmod(
                    np.unique(nodes[sequences] * alphabet_size + labels[positions]),
                    alphabet_size,
                )
            )
            nodes[sequences] = self.base[nodes[sequences]] + labels[positions]

    def walk(self, labels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the node reached after each label of each sequence, or ``ABSENT`` from the first mismatch onwards."""
        visited = np.empty(len(labels), np.int64)
        nodes = np.full(len(bounds) - 1, ROOT)
        for sequences, positions in levels(bounds):
            slots = self.base[nodes[sequences]] + labels[positions]
            slots[(slots < 0) | (slots >= len(self.check))] = ROOT
            visited[positions] = nodes[sequences] = np.where(
                self.check[slots] == nodes[sequences], slots, ABSENT
            )
        return visited

    def _add_edges(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Insert one level's sorted edges. Sibling groups go first, since single children can fill any gaps."""
        starts = np.flatnonzero(is_run_start(parents))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            parent = parents[start]
            child_labels = labels[start : start + size]
            self.base[parent] = (
                self._room_for(child_labels - child_labels[0]) - child_labels[0]
            )
            self.check[self.base[parent] + child_labels] = parent
        single_edges = starts[sizes == 1]
        slots = self._free_slots(len(single_edges))
        self.base[parents[single_edges]], self.check[slots] = (
            slots - labels[single_edges],
            parents[single_edges],
        )

    def _room_for(self, offsets: np.ndarray) -> int:
        """Find the next slot with all ``offsets`` free. The search never backtracks, so packing takes linear time."""
        while True:
            self._reserve(self._next_family + _SLOTS_TRIED_AT_ONCE + offsets[-1])
            slots = np.arange(_SLOTS_TRIED_AT_ONCE) + self._next_family
            for start in range(0, len(offsets), 16):
                slots = slots[
                    (
                        self.check[slots[:, None] + offsets[start : start + 16]]
                        == _FREE
                    ).all(axis=1)
                ]
                if not len(slots):
                    break
            else:
                self._next_family = slots[0]
                return slots[0]
            self._next_family += _SLOTS_TRIED_AT_ONCE

    def _free_slots(self, count: int) -> np.ndarray:
        slots = np.empty(0, np.int64)
        while len(slots) < count:
            start, self._next_single = (
                self._next_single,
                self._next_single + count - len(slots),
            )
            self._reserve(self._next_single)
            slots = np.append(
                slots,
                start + np.flatnonzero(self.check[start : self._next_single] == _FREE),
            )
        return slots

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            self.base, self.check = np.pad(self.base, (0, size)), np.pad(
                self.check, (0, size), constant_values=_FREE
            )


def levels(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth starting at 1, yield the indices of the sequences that reach it and their label positions."""
    sequences = np.arange(len(bounds) - 1)
    positions = bounds[:-1]
    while (is_active := positions < bounds[sequences + 1]).any():
        sequences = sequences[is_active]
        positions = positions[is_active]
        yield sequences, positions
        positions = positions + 1
