"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all groups of suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sellby.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    run_sizes,
    sort_with_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 16
# Maximum suffixes per trie. Larger groups are first partitioned around a pivot suffix.
TRIE_SUFFIXES = 32
_COMPARED_BYTES = 1 << 19
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
_BELOW, _EQUAL = 0, 1


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, bucket_ids: np.ndarray
) -> np.ndarray:
    """Return the inverse suffix array: each suffix's rank, ordered by bucket and then by its first `depth` bytes.

    Tied suffixes share the lowest rank of their group. Every suffix must be at least `depth` bytes long.
    """
    sorter = _Sorter(data, starts, depth, bucket_ids)
    sorter.order_by_tries(sorter.split_large(sorter.sort_shallow()))
    return sorter.ranks


class _Sorter:
    """Suffix sort state. Suffixes still tied at the same rank form a group; `sizes` holds each suffix's group size."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depth: int, bucket_ids: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.depth = depth
        first_bytes = data[starts].astype(np.int64) << 8 | data[starts + (depth > 1)]
        keys, order = sort_with_indices(bucket_ids << 16 | first_bytes)
        is_group_start = run_start_mask(keys)
        sizes = run_sizes(is_group_start)
        self.ranks = np.empty_like(order)
        self.sizes = np.empty_like(order)
        self.ranks[order], self.sizes[order] = np.repeat(
            np.flatnonzero(is_group_start), sizes
        ), np.repeat(sizes, sizes)
        self._pivots = np.empty_like(order)
        self._counts = np.zeros(3 * len(order), np.int64)

    def sort_shallow(self) -> np.ndarray:
        """Run multikey quicksort on eight bytes at a time. Return the suffixes still tied at the shallow depth."""
        packed = sliding_uint64(self.data, ">u8").astype(np.uint64)
        max_depth = min(SHALLOW_DEPTH, self.depth) - 8
        # Each group uses its last member as the pivot, so a random permutation gives random pivots.
        tied = np.random.default_rng(0).permutation(np.flatnonzero(self.sizes > 1))
        active = tied
        depths = np.zeros(len(tied), np.int64)
        while len(
            remaining := np.flatnonzero(
                (self.sizes[active] > 1) & (depths <= max_depth)
            )
        ):
            active = active[remaining]
            depths = depths[remaining]
            keys = packed[self.starts[active] + depths]
            depths += 8 * self._partition(
                active, keys, keys[self._pivot_places(active)]
            )
        return tied[self.sizes[tied] > 1]

    def split_large(self, tied: np.ndarray) -> np.ndarray:
        """Quicksort on whole suffixes until every unresolved group fits in a trie. Return those groups' suffixes."""
        is_unresolved = np.zeros(len(self.starts), bool)
        is_unresolved[tied] = True
        while len(tied := tied[self.sizes[tied] > TRIE_SUFFIXES]):
            starts = self.starts[tied]
            pivot_starts = starts[self._pivot_places(tied)]
            mismatch_pos = self._mismatch(starts, pivot_starts)
            equals_pivot = self._partition(
                tied,
                self.data[starts + mismatch_pos],
                self.data[pivot_starts + mismatch_pos],
            )
            is_unresolved[tied[equals_pivot]] = False
            tied = tied[~equals_pivot]
        return np.flatnonzero(is_unresolved & (self.sizes > 1))

    def order_by_tries(self, tied: np.ndarray) -> None:
        """Insert each group into a blind trie and rank it by leaf order. Costs one full comparison per suffix."""
        groups, order = sort_with_indices(self.ranks[tied])
        tied = tied[order]
        starts = self.starts[tied]
        index_in_group = concat_ranges(0, run_sizes(run_start_mask(groups)))
        tries = _BlindTries(self.data, starts, index_in_group)
        for i in range(1, index_in_group.max(initial=0) + 1):
            to_insert = np.flatnonzero(index_in_group == i)
            new_starts = starts[to_insert]
            leaf_starts = starts[tries.leaves_reached(to_insert)]
            mismatch_pos = self._mismatch(new_starts, leaf_starts)
            diff_bits = (
                self.data[new_starts + mismatch_pos]
                ^ self.data[leaf_starts + mismatch_pos]
            )
            differs = diff_bits > 0
            tries.insert(
                to_insert[differs],
                (8 * mismatch_pos + _LEADING_ZEROS[diff_bits])[differs],
            )
        self.ranks[tied] += tries.suffixes_before()

    def _pivot_places(self, members: np.ndarray) -> np.ndarray:
        groups = self.ranks[members]
        self._pivots[groups] = np.arange(len(members))
        return self._pivots[groups]

    def _partition(
        self, members: np.ndarray, keys: np.ndarray, pivot_keys: np.ndarray
    ) -> np.ndarray:
        """Three-way partition each group around its pivot. Return a mask of the members equal to the pivot."""
        ge_pivot = keys >= pivot_keys
        gt_pivot = keys > pivot_keys
        ranks = self.ranks[members]
        base_slots = 3 * ranks
        slots = base_slots + ge_pivot + gt_pivot
        np.add.at(self._counts, slots, 1)
        self.ranks[members] = (
            ranks
            + ge_pivot * self._counts[base_slots + _BELOW]
            + gt_pivot * self._counts[base_slots + _EQUAL]
        )
        self.sizes[members] = self._counts[slots]
        self._counts[slots] = 0
        return ge_pivot & ~gt_pivot

    def _mismatch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the offset of the first differing byte for each pair of suffixes, or 0 if they are equal."""
        suffixes = sliding_window_view(self.data, self.depth)
        batch_size = _COMPARED_BYTES // self.depth + 1
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ]
        return np.concatenate(
            [
                (suffixes[left[batch]] != suffixes[right[batch]]).argmax(axis=1)
                for batch in batches
            ]
        )


class _BlindTries:
    """One binary Patricia trie per group. A node stores no text, only the index of the bit it branches on.

    Inserting suffix `i` creates node `i` and leaf `~i`. `links` has two child slots per node, followed by the roots.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, index_in_group: np.ndarray
    ):
        self.data, self.starts = data, starts
        group_starts = np.arange(len(starts)) - index_in_group
        self.roots = 2 * len(starts) + group_starts
        self.bits = np.zeros(len(starts), np.int64)
        self.links = np.zeros(3 * len(starts), np.int64)
        self.links[self.roots] = ~group_starts

    def leaves_reached(self, suffixes: np.ndarray) -> np.ndarray:
        """For each suffix, return an already inserted suffix with the longest common prefix."""
        return ~self.links[
            self._descend(suffixes, np.full(len(suffixes), np.iinfo(np.int64).max))
        ]

    def insert(self, suffixes: np.ndarray, bits: np.ndarray) -> None:
        """Insert at most one suffix per trie, branching at the given bit positions."""
        slots = self._descend(suffixes, bits)
        directions = self._bit(suffixes, bits)
        self.bits[suffixes] = bits
        self.links[2 * suffixes + directions] = ~suffixes
        self.links[2 * suffixes + 1 - directions] = self.links[slots]
        self.links[slots] = suffixes

    def suffixes_before(self) -> np.ndarray:
        """Return each suffix's rank within its trie: the number of suffixes at leaves to the left of its own."""
        ranks, left_counts = np.zeros((2, len(self.starts)), np.int64)
        active = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while len(internal := np.flatnonzero(nodes >= 0)):
            active, nodes = active[internal], nodes[internal]
            directions = self._bit(active, self.bits[nodes])
            np.add.at(left_counts, nodes, 1 - directions)
            ranks[active] += directions * left_counts[nodes]
            nodes = self.links[2 * nodes + directions]
        return ranks

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the slot where each suffix reaches a leaf, or a node that branches at or after its stop bit."""
        slots = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(suffixes[active], self.bits[nodes])
        return slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1
