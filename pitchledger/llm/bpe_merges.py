"""Vectorised byte-pair encoding: tokenize greedily, verify, and run exact merges only on the words that fail.

A token sequence is the encoding of its word if and only if each adjacent pair, encoded on its own, yields the same
pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This can be checked from the two tokens'
merge histories, so the greedy longest match is verified without encoding anything.

Words are non-empty slices of a flat integer array; word ``w`` spans ``offsets[w]`` to ``offsets[w + 1]``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pitchledger.llm.words import lengths_to_offsets, segment_ids, is_run_start

# Sentinel for continuation symbols in arrays that store each token at the position of its first symbol.
INSIDE = -1


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids in rank order, for a vocabulary of ``size`` ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        self._size, self._never = size, len(merges)
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._merged] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge only, after the merges of its parts"
            )
        self._pairs = pd.Index(self._left * size + self._right)
        self._build_trie()

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as unmerged tokens. Return the merged tokens and the word offsets into them."""
        word_ids = segment_ids(offsets)
        aligned_tokens = self.propose(symbols, offsets)
        starts = np.flatnonzero(aligned_tokens != INSIDE)
        pair_idx = np.flatnonzero(word_ids[starts[1:]] == word_ids[starts[:-1]])
        left = starts[pair_idx]
        right = starts[pair_idx + 1]
        is_invalid = np.zeros(len(offsets) - 1, bool)
        is_invalid[
            word_ids[
                left[~self.compatible(aligned_tokens[left], aligned_tokens[right])]
            ]
        ] = True
        fallback_idx = np.flatnonzero(is_invalid[word_ids])
        aligned_tokens[fallback_idx] = self.merge(
            symbols[fallback_idx], word_ids[fallback_idx]
        )
        return (
            aligned_tokens[aligned_tokens != INSIDE],
            lengths_to_offsets(aligned_tokens != INSIDE)[offsets],
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match, storing each token at the position of its first symbol."""
        num_symbols = len(symbols)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_matches = symbols.copy()
        next_starts = np.arange(1, num_symbols + 1)
        starts, nodes = np.arange(num_symbols), symbols
        for depth in range(1, self._longest):
            active = np.flatnonzero(starts + depth < word_ends[starts])
            edges = self._edges.get_indexer(
                nodes[active] * self._size + symbols[starts[active] + depth]
            )
            starts = starts[active[edges >= 0]]
            nodes = self._edge_targets[edges[edges >= 0]]
            match_starts = starts[is_token := nodes < self._size]
            longest_matches[match_starts], next_starts[match_starts] = (
                nodes[is_token],
                match_starts + depth + 1,
            )
        # Pointer doubling traverses the tokens of a word of any length in O(log n) steps.
        jumps = np.append(
            np.where(next_starts < word_ends, next_starts, num_symbols), num_symbols
        )
        visited = np.zeros(num_symbols + 1, bool)
        visited[offsets] = True
        while (reached := jumps[visited]).min() < num_symbols:
            visited[reached], jumps = True, jumps[jumps]
        return np.where(visited[:-1], longest_matches, INSIDE)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge (ranked below ``rank_limit``, if given) crosses the boundary of each token pair.

        The merges that built both tokens are undone in reverse order. At each step, the parts at the boundary must have
        no merge that would have applied earlier. Ties go to the leftmost merge, so the limit is one higher on the right.
        """
        rank_limit = (
            np.full(len(left), self._never) if rank_limit is None else rank_limit
        )
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            )
            undo_rank = np.maximum(left_rank, right_rank)[active]
            undo_right = (right_rank >= left_rank)[active]
            left = np.where(undo_right, left[active], self._right[undo_rank])
            right = np.where(undo_right, self._left[undo_rank], right[active])
            pending = pending[active]
            rank_limit = undo_rank + undo_right
        return is_compatible

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE, storing each token at the position of its first symbol. ``word_ids`` maps symbols to words.

        Merges can only conflict within one token length of each other. Each pass therefore applies every merge with no
        lower-ranked merge in that range, so all parts of a very long word are merged in parallel.
        """
        aligned_tokens = np.full(len(symbols), INSIDE)
        positions = np.arange(len(symbols))
        tokens = symbols.copy()
        ranks = np.full(len(symbols), self._never)
        changed = positions
        while len(tokens):
            changed = changed[(changed >= 0) & (changed < len(tokens) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self._ranks(tokens[changed], tokens[changed + 1])
            min_ranks = self._earliest_nearby(ranks, word_ids)
            is_active = min_ranks < self._never
            aligned_tokens[positions[~is_active]] = tokens[~is_active]

            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            # Runs of a repeated token are merged pairwise from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[
                ((to_merge - run_starts) % 2 == 0)
                & (ranks[run_starts - 1] != ranks[to_merge])
            ]
            tokens[to_merge], ranks[to_merge], is_active[to_merge + 1] = (
                self._merged[ranks[to_merge]],
                self._never,
                False,
            )
            to_merge = np.cumsum(is_active)[to_merge] - 1
            changed = np.append(to_merge - 1, to_merge)
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            ranks = ranks[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return aligned_tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _earliest_nearby(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the minimum rank over each position's block and the adjacent blocks of the same word.

        The block size is the maximum token length.
        """
        is_block_start = is_run_start(word_ids)
        is_block_start[:: self._longest] = True
        block_starts = np.flatnonzero(is_block_start)
        block_mins = np.minimum.reduceat(ranks, block_starts)
        pair_idx = np.flatnonzero(
            word_ids[block_starts[1:]] == word_ids[block_starts[:-1]]
        )
        min_ranks = block_mins.copy()
        min_ranks[pair_idx] = np.minimum(block_mins[pair_idx], block_mins[pair_idx + 1])
        min_ranks[pair_idx + 1] = np.minimum(
            min_ranks[pair_idx + 1], block_mins[pair_idx]
        )
        return np.repeat(min_ranks, np.diff(block_starts, append=len(ranks)))

    def _build_trie(self) -> None:
        """Build a trie of the tokens whose symbol sequence encodes back to the same token.

        A token's node id is its token id; prefix-only nodes get ids beyond the vocabulary.
        """
        sequences = {
            token: (token,) for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        is_reachable = self.compatible(self._left, self._right, np.arange(self._never))
        for left, right, merged in np.column_stack(
            [self._left, self._right, self._merged]
        )[is_reachable].tolist():
            if left in sequences and right in sequences:
                sequences[merged] = sequences[left] + sequences[right]
        nodes = {sequence: token for token, sequence in sequences.items()}
        for sequence in sequences.values():
            while (sequence := sequence[:-1]) and sequence not in nodes:
                nodes[sequence] = self._size + len(nodes)
        edges = {
            nodes[prefix[:-1]] * self._size + prefix[-1]: node
            for prefix, node in nodes.items()
            if prefix[1:]
        }
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._edge_targets = np.array(list(edges.values()), np.int64)
        self._longest = max(map(len, nodes))
