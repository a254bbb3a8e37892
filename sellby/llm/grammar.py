"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token ids, with random access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sellby.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    run_sizes,
    sort_with_indices,
)

# Storing a rule takes three integers, so it only saves space if its pair occurs at least four times.
MIN_PAIR_COUNT = 4
# Compression stops after the first pass that shortens the sequence by no more than this fraction.
MIN_GAIN = 0.05


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed token sequence.

    Symbols below `terminals` are token ids. Nonterminal `terminals + i` represents the pair `rules[i]` and expands
    to `lengths[i]` ids. `sequence` expands to the full text.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_uses: int = MIN_PAIR_COUNT, min_gain: float = MIN_GAIN
    ) -> Grammar:
        """Build a grammar by repeatedly replacing frequent pairs with new symbols.

        Each pass creates many rules at once. Where two pairs overlap, the more frequent one is replaced, as it
        would be if rules were created one at a time.
        """
        terminals = int(ids.max(initial=0)) + 1
        sequence = ids.astype(np.int64)
        sizes = np.ones(terminals, np.int64)
        rules = [np.empty((0, 2), np.int64)]
        while len(sequence) > 1:
            positions, counts = _pairs_to_replace(sequence, len(sizes), min_uses)
            first_positions = positions[sizes_to_offsets(counts)[:-1]]
            rules.append(
                np.column_stack(
                    [sequence[first_positions], sequence[first_positions + 1]]
                )
            )
            sequence[positions] = np.repeat(
                np.arange(len(sizes), len(sizes) + len(counts)), counts
            )
            sizes = np.concatenate([sizes, sizes[rules[-1]].sum(axis=1)])
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions + 1] = False
            sequence = sequence[np.flatnonzero(keep_mask)]
            if len(positions) <= min_gain * len(keep_mask):
                break
        return cls(terminals, np.concatenate(rules), sizes[terminals:], sequence)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `start:stop`, using expansion lengths to skip symbols outside the range."""
        start, stop = max(start, 0), min(stop, len(self))
        ids = np.empty(max(stop - start, 0), np.int32)
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        left_children, right_children = self.rules.T
        while len(symbols) and len(ids):
            if len(ids) < len(self):
                in_range = np.flatnonzero(
                    (positions < len(ids)) & (positions + self._sizes[symbols] > 0)
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Nonterminals written here are later overwritten by the first in-range token id of their expansion.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = left_children[rule_ids]
            symbols = np.concatenate([left, right_children[rule_ids]])
            positions = np.concatenate([positions, positions + self._sizes[left]])
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._sizes[self.sequence])


def _pairs_to_replace(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping frequent pairs, grouped by pair, and the size of each group."""
    keys = sequence[:-1] * n_symbols
    keys += sequence[1:]
    pairs, positions = sort_with_indices(keys)
    counts = run_sizes(run_start_mask(pairs))
    # Break frequency ties with a hash, so that a repeated passage is compressed along its entire length.
    tiebreaker = np.arange(len(counts), dtype=np.uint32) * np.uint32(2654435761) >> 20
    pair_priority = (
        np.minimum(counts, 1 << 19).astype(np.uint32) << 12 | tiebreaker
    ) * (counts >= min_uses)
    priority = np.zeros(len(keys) + 2, np.uint32)
    left = priority[:-2]
    current = priority[1:-1]
    right = priority[2:]
    current[positions] = np.repeat(pair_priority, counts)
    is_local_max = (current > left) & (current > right)
    # When adjacent pairs tie, as in a run of one symbol, select the even positions.
    is_local_max[::2] = (
        (current[::2] >= left[::2]) & (current[::2] >= right[::2]) & (current[::2] > 0)
    )
    selected = np.flatnonzero(is_local_max[positions])
    use_counts = run_sizes(run_start_mask(pairs[selected]))
    return (
        positions[selected[np.repeat(use_counts >= min_uses, use_counts)]],
        use_counts[use_counts >= min_uses],
    )
