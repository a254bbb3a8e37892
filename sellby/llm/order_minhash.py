"""Word shingling, Order MinHash signatures (Marçais et al., 2019), and banded sequence alignment."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sellby.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    parent_indices,
    run_sizes,
    run_sums,
    concat_ranges,
)
from sellby.llm.texts import Words

_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_INITIAL_SLACK = 16


@dataclass(frozen=True)
class Shingles:
    """Hashed lowercase word n-grams for a batch of texts, in text order.

    A non-empty text with fewer words than the shingle size produces a single shingle.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        words = Words.of(pc.utf8_lower(texts))
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], shingle_size), 0
        )
        hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[offset : offset + len(hashes)]
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        return cls(
            hashes[
                concat_ranges(
                    words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
                )
            ],
            sizes_to_offsets(counts),
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def labelled(self) -> np.ndarray:
        """Hash each shingle with its occurrence index within its text, so that repeats get distinct hashes."""
        keys = self.hashes + parent_indices(self.counts).view(np.uint64)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        repeated = np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])
        repeated = repeated[np.argsort(keys[repeated], kind="stable")]
        labelled = self.hashes.copy()
        labelled[repeated] += mix64(
            concat_ranges(0, run_sizes(run_start_mask(keys[repeated]))).view(np.uint64)
        )
        return mix64(labelled)

    def signatures(self, tables: int, picks: int) -> np.ndarray:
        """Compute one Order MinHash signature per text and hash table.

        A signature hashes the `picks` lowest-ranked labelled shingles in text order. Two texts collide in a table
        if they select the same shingles in the same order.
        """
        labelled = self.labelled()
        non_empty = np.flatnonzero(self.counts)
        starts = self.offsets[non_empty]
        counts = self.counts[non_empty]
        sample_sizes = np.minimum(self.counts, picks)
        position_hashes = mix64(concat_ranges(1, sample_sizes).view(np.uint64))
        signatures = np.empty((len(sample_sizes), tables), np.uint64)
        for table, multiplier in enumerate(
            mix64(np.arange(1, tables + 1, dtype=np.uint64)) | 1
        ):
            ranks = labelled * multiplier
            for _ in range(picks):
                ranks[
                    ranks == np.repeat(np.minimum.reduceat(ranks, starts), counts)
                ] = _SELECTED_SENTINEL
            sample = labelled[ranks == _SELECTED_SENTINEL] * multiplier
            signatures[:, table] = run_sums(
                mix64(sample + position_hashes), sizes_to_offsets(sample_sizes)
            )
        return signatures


def meets_alignment_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether two sequences have an indel-only alignment with at least `threshold` of its columns matching.

    If their common elements appear in the same order, the fraction of matching columns is their Jaccard similarity.
    """
    required_matches = -(
        -threshold.numerator
        * (len(left) + len(right))
        // (threshold.numerator + threshold.denominator)
    )
    # Elements missing from the other sequence never match, and a common prefix or suffix always can, so strip both.
    left, right = left[_isin(left, right)], right[_isin(right, left)]
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
        required_matches = required_matches - prefix_len
    left, right = sorted((left, right), key=len)
    if not 0 < required_matches <= len(left):
        return required_matches <= 0
    slack = _INITIAL_SLACK
    max_slack = len(left) - required_matches
    while not _aligns_in_band(left, right, min(slack, max_slack)):
        if slack >= max_slack:
            return False
        slack *= 2
    return True


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _aligns_in_band(shorter: np.ndarray, longer: np.ndarray, slack: int) -> bool:
    """Return whether all but `slack` elements of `shorter` can be matched, using banded dynamic programming."""
    upper_band = len(longer) - len(shorter) + slack + 1
    lcs_lengths = np.zeros(len(longer) + 1, np.int32)
    for row, element in enumerate(shorter):
        low = max(row - slack, 0)
        high = min(row + upper_band, len(longer))
        diagonal = lcs_lengths[low:high] + (longer[low:high] == element)
        np.maximum.accumulate(
            np.maximum(diagonal, lcs_lengths[low + 1 : high + 1]),
            out=lcs_lengths[low + 1 : high + 1],
        )
        if lcs_lengths[high] + slack <= row:
            return False
    return True
