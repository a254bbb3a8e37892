"""Bloom filter cascades (Larisch et al., 2017) for exact membership tests over a known universe of keys.

The first filter stores the member keys, the second stores the non-members that are false positives of the first,
the third the members that are false positives of the second, and so on until no false positives remain. The first
filter that rejects a key determines its membership. Keys outside the universe may be misclassified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm.arrays import GOLDEN_RATIO_64, run_start_mask, hash_spans, mix64
from sellby.llm.scratch import Scratch
from sellby.llm.tasks import Columns, map_blocks
from sellby.llm.texts import flatten_bytes

# Each probe halves the false positive rate and costs 1.44 bits per key. Fewer levels mean fewer Spark jobs.
MIN_PROBES = 4
_MAX_PROBES = 48


@dataclass(frozen=True)
class _BloomLevel:
    seed: int
    size: int
    probes: int

    def cells(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each probe, yield every key's 64-bit word index and its bit mask within that word."""
        data, offsets = flatten_bytes(keys)
        hashes = hash_spans(data, offsets[:-1], offsets[1:], self.seed)
        for _ in range(self.probes):
            hashes = mix64(hashes + GOLDEN_RATIO_64)
            yield ((hashes >> 6) % self.size).view(np.int64), np.uint64(1) << (
                hashes & 63
            )

    def passes(self, bitset: np.ndarray, keys: pa.Array) -> np.ndarray:
        return np.logical_and.reduce(
            [
                bitset[word_indices] & masks > 0
                for word_indices, masks in self.cells(keys)
            ]
        )


@dataclass(frozen=True)
class BloomCascade:
    """An ordered sequence of Bloom filters, using a few bytes per member key in total."""

    filters: tuple[tuple[_BloomLevel, np.ndarray], ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        scratch: Scratch,
        min_probes: int = MIN_PROBES,
    ) -> BloomCascade:
        """Build a cascade that separates `members` from the other keys in `universe`.

        Both inputs have a string column `key`. `members` must be distinct. `universe` has at most `universe_size`
        keys and may contain duplicates. It streams once through the first filter, and only matches are shuffled.
        """
        filters: list[tuple[_BloomLevel, np.ndarray]] = []
        included = members
        excluded = universe
        n_included = members.count()
        n_excluded = universe_size
        while n_included:
            # Target fewer false positives than inserted keys, so that each level is smaller than the previous one.
            probes = min(
                min_probes + (n_excluded // n_included // 2).bit_length(), _MAX_PROBES
            )
            level = _BloomLevel(
                len(filters), math.ceil(n_included * probes / math.log(2) / 64), probes
            )
            filters.append((level, _build_filter_bits(level, included)))
            hits = _filter_by_bloom(excluded, *filters[-1])
            included, excluded = (
                scratch.table(
                    hits if level.seed else hits.distinct().subtract(members)
                ),
                included,
            )
            n_included, n_excluded = included.count(), n_included
        return cls(tuple(filters))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of filters."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level, bitset in self.filters:
            candidates = candidates[level.passes(bitset, keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def _build_filter_bits(level: _BloomLevel, keys: DataFrame) -> np.ndarray:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            word_indices, masks = map(np.concatenate, zip(*level.cells(batch["key"])))
            order = np.argsort(word_indices)
            run_starts = np.flatnonzero(run_start_mask(word_indices[order]))
            yield word_indices[order][run_starts], np.bitwise_or.reduceat(
                masks[order], run_starts
            ).view(np.int64)

    nonzero_words = (
        map_blocks(keys, set_bits, "word int, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bitset = np.zeros(level.size, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset.view(np.uint64)


def _filter_by_bloom(
    keys: DataFrame, level: _BloomLevel, bitset: np.ndarray
) -> DataFrame:
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [batch["key"].filter(level.passes(broadcast_bitset.value, batch["key"]))]
            for batch in batches
        )

    return map_blocks(keys, probe, "key string")
