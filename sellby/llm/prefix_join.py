"""Candidate generation for an exact Jaccard self-join of token sets, using PPJoin filters (Xiao et al., 2008).

When all sets use the same token order, rarest first, two similar sets must share a token among their first few: the
*prefix*. Each prefix token becomes a posting, and postings are shuffled by token. Within a task, a pair must pass:

- the length filter: the set sizes are compatible with the similarity threshold;
- the positional filter: enough tokens remain in both sets after the shared one;
- the bitmap filter (Sandes et al., 2017): the Hamming distance between the sets' parity bitmaps, a lower bound on
  the number of differing tokens, is small enough.

The filters have no false negatives and few false positives, so only the remaining pairs need their texts verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm.arrays import (
    bounded_slices,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    parent_indices,
    run_sizes,
    sort_with_indices,
    concat_ranges,
)
from sellby.llm.tasks import Columns, map_blocks, map_groups
from sellby.llm.texts import to_binary_array, flatten_bytes, list_sizes, to_list_array
from sellby.operators.lookups import broadcast_if_small
from sellby.operators.rows import top_n_per_key

# A token with more postings than this is hot and is split across tasks. Its unmatched sets then need a second pass,
# so a token is not split as long as it fits comfortably in a bucket.
HOT_TOKEN_THRESHOLD = 1 << 16
# Maximum number of tokens to broadcast. Omitting a token can add skew or run time, but never loses a candidate.
_BROADCAST_TOKENS = 1_000_000
_SAMPLED_POSTINGS = 32
_CANDIDATES_PER_SET = 3
_BUCKET_POSTINGS = 200_000
_PAIRS_PER_BATCH = 1 << 17
_MAX_BITMAP_WORDS = 128
# The prefilter compares a posting with `_RUN` neighbours at a time, using at most `_SCREEN_WORDS` bitmap words.
_RUN, _SCREEN_WORDS = 16, 4
_WIDENING = 8
_ASKS, _DIVIDED = 1, 2
_ORDER_COLUMNS = ("id", "turn")
_POSTING_DTYPE = np.dtype(
    {
        "names": ["set", *_ORDER_COLUMNS, "tile", "size", "place", "flags"],
        "formats": [*["<i8"] * 3, *["<u4"] * 3, "u1"],
    }
)


def compute_set_signatures(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[pa.Array, pa.Array]:
    """Compute the `prefix` and `bitmap` of non-empty sets from their token hashes, given in the global token order."""
    prefix_lengths = sizes + threshold.numerator * sizes // -threshold.denominator + 1
    prefixes = tokens[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)].view(
        np.int64
    )
    widths = _bitmap_words(sizes)
    offsets = sizes_to_offsets(widths)
    parities = np.zeros(64 * offsets[-1], np.uint8)
    bit_positions = np.repeat(64 * offsets[:-1], sizes) + (
        tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    )
    np.add.at(parities, bit_positions, np.uint8(1))
    return to_list_array(prefixes, sizes_to_offsets(prefix_lengths)), to_binary_array(
        np.packbits(parities & 1).view(np.uint64), offsets
    )


def _bitmap_words(sizes: np.ndarray) -> np.ndarray:
    """Return each set's bitmap width in 64-bit words, at about one bit per token.

    Widths are powers of two so that a wider bitmap can be XOR-folded into a narrower one.
    """
    return np.minimum(
        1 << np.frexp((sizes - 1) // 64)[1].astype(np.int64), _MAX_BITMAP_WORDS
    )


@dataclass(frozen=True)
class PrefixJoin:
    """Generates candidate pairs of similar sets by prefix filtering.

    Inputs need a numeric `set` id, a `size`, the columns from `compute_set_signatures`, and the ordering columns
    `id` and `turn`.
    """

    threshold: Fraction
    buckets: int
    crowd: int

    @classmethod
    def sized_for(
        cls,
        sets_df: DataFrame,
        threshold: Fraction,
        hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
    ) -> PrefixJoin:
        """Create a join with enough token buckets to bound the number of postings per bucket for `sets_df`."""
        n_sets, n_tokens = sets_df.agg(F.count("*"), F.sum("size")).first()
        return cls(
            threshold,
            1 + int(n_sets + (n_tokens or 0) * (1 - threshold)) // _BUCKET_POSTINGS,
            hot_token_threshold,
        )

    def closest_candidates(self, sets_df: DataFrame) -> DataFrame:
        """Return the top `earlier` candidates for each `later` set, plus a null `earlier` if there may be more.

        The result is never much larger than the input. Sets that share a hot token are compared only within small
        random partitions.
        """
        sets_df = sets_df.withColumn("asks", F.lit(True))
        partition_counts = self._parts(sets_df, max(2, math.isqrt(self.crowd)))
        candidates_df = self._candidates(
            sets_df, _SkewRouting(partition_counts, None, None), _CANDIDATES_PER_SET
        )
        ranked_df = top_n_per_key(
            candidates_df,
            ["later"],
            _CANDIDATES_PER_SET + 1,
            F.asc_nulls_last("gaps"),
            "earlier",
        )
        return ranked_df.select(
            "later",
            F.when(F.col("rank") <= _CANDIDATES_PER_SET, F.col("earlier")).alias(
                "earlier"
            ),
        )

    def all_candidates(self, probe_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return every candidate pair of a `later` set in `probe_df` (a subset of `sets_df`) and an `earlier` set."""
        tokens = (
            probe_df.select(F.explode("prefix"))
            .distinct()
            .limit(_BROADCAST_TOKENS + 1)
            .toArrow()[0]
            .to_numpy()
        )
        probe_tokens = pd.Index(tokens) if len(tokens) <= _BROADCAST_TOKENS else None
        routing = _SkewRouting(
            self._parts(sets_df, self.crowd),
            self._parts(probe_df, self.crowd),
            probe_tokens,
        )
        probe_flags_df = broadcast_if_small(
            probe_df.select("set", F.lit(True).alias("asks"))
        )
        return self._candidates(
            sets_df.join(probe_flags_df, "set", "left").fillna({"asks": False}),
            routing,
            None,
        ).drop("gaps")

    def _parts(self, sets_df: DataFrame, partition_size: int) -> pd.Series:
        """Estimate from a sample how many partitions of `partition_size` postings each hot token needs."""
        sample_interval = max(1, self.crowd // _SAMPLED_POSTINGS)
        sample_df = sets_df.filter(
            F.pmod(F.xxhash64("set"), F.lit(sample_interval)) == 0
        ).select(F.explode("prefix").alias("token"))
        hot_tokens_df = (
            sample_df.groupBy("token")
            .count()
            .filter(F.col("count") * sample_interval > self.crowd)
        )
        tokens, counts = (
            hot_tokens_df.orderBy(F.desc("count"))
            .limit(_BROADCAST_TOKENS)
            .toArrow()
            .columns
        )
        return pd.Series(
            -(counts.to_numpy() * sample_interval // -partition_size), tokens.to_numpy()
        )

    def _candidates(
        self, sets_df: DataFrame, routing: _SkewRouting, proposals: int | None
    ) -> DataFrame:
        broadcast_routing = sets_df.sparkSession.sparkContext.broadcast(routing)
        n_grid_tiles = (
            0
            if routing.shares is None
            else routing.parts.mul(routing.shares, fill_value=1).sum()
        )
        n_buckets = (
            self.buckets + int(n_grid_tiles) * 2 * self.crowd // _BUCKET_POSTINGS
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from _pack_postings(batch, broadcast_routing.value, n_buckets)

        signatures_df = sets_df.select(
            "set", *_ORDER_COLUMNS, "size", "prefix", "bitmap", "asks"
        )
        packed_df = map_blocks(
            signatures_df, pack_batches, "bucket long, postings binary, bitmaps binary"
        )
        search = partial(_search_bucket, threshold=self.threshold, proposals=proposals)
        return map_groups(
            packed_df, ["bucket"], search, "later long, earlier long, gaps long"
        ).distinct()


@dataclass(frozen=True)
class _SkewRouting:
    """Salting plan that spreads each hot token over a grid of tiles.

    The grid has `parts` columns for all sets and `shares` rows for probe sets (those flagged `asks`). If `shares` is
    None, each set goes only to its own partition. If `wanted` is set, other tokens are dropped because no probe set
    needs them.
    """

    parts: pd.Series
    shares: pd.Series | None
    wanted: pd.Index | None


def _pack_postings(
    batch: pa.RecordBatch, routing: _SkewRouting, n_buckets: int
) -> Iterator[Columns]:
    """Serialize the postings of a batch of sets into one row per bucket of tiles."""
    prefix_lengths = list_sizes(batch["prefix"])
    tokens = batch["prefix"].flatten().to_numpy()
    row_idx = parent_indices(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    if routing.wanted is not None:
        is_probe_token = routing.wanted.get_indexer(tokens) >= 0
        tokens = tokens[is_probe_token]
        row_idx = row_idx[is_probe_token]
        positions = positions[is_probe_token]
    set_ids = batch["set"].to_numpy()
    is_probe = batch["asks"].to_numpy(zero_copy_only=False)
    salts = (
        mix64(set_ids.view(np.uint64)[row_idx] ^ tokens.view(np.uint64)) >> 1
    ).view(np.int64)

    for posting_idx, tiles, flags in _route_to_tiles(
        tokens, salts, is_probe[row_idx], routing
    ):
        tile_hashes = mix64(tokens[posting_idx].view(np.uint64) + tiles.view(np.uint64))
        bucket_ids, order = sort_with_indices(
            ((tile_hashes >> 32) * n_buckets >> 32).view(np.int64)
        )
        posting_idx = posting_idx[order]
        postings = np.empty(len(posting_idx), _POSTING_DTYPE)
        for name in ("set", *_ORDER_COLUMNS, "size"):
            postings[name] = batch[name].to_numpy()[row_idx[posting_idx]]
        postings["tile"], postings["place"], postings["flags"] = (
            tile_hashes[order],
            positions[posting_idx],
            flags[order],
        )
        bitmaps, bitmap_offsets = flatten_bytes(
            batch["bitmap"].take(row_idx[posting_idx])
        )
        offsets = sizes_to_offsets(run_sizes(run_start_mask(bucket_ids)))
        yield bucket_ids[offsets[:-1]], to_binary_array(
            postings, offsets
        ), to_binary_array(bitmaps, bitmap_offsets[offsets])


def _route_to_tiles(
    tokens: np.ndarray, salts: np.ndarray, is_probe: np.ndarray, routing: _SkewRouting
) -> Iterator[tuple]:
    """Assign postings to the tiles of their token, yielding `(posting indices, tiles, flags)`."""
    n_parts = routing.parts.reindex(tokens, fill_value=1).to_numpy()
    if routing.shares is None:
        yield np.arange(len(tokens)), salts % n_parts, _ASKS | (n_parts > 1) * _DIVIDED
        return
    # Replicate every posting down its grid column, and probe postings across the rest of their row as well.
    n_probe_parts = routing.shares.reindex(tokens, fill_value=1).to_numpy()
    n_replicas = n_probe_parts + is_probe * (n_parts - 1)
    for batch in bounded_slices(n_replicas, _BUCKET_POSTINGS):
        posting_idx = parent_indices(n_replicas[batch]) + batch.start
        replica_idx = concat_ranges(0, n_replicas[batch])
        column_offset = np.maximum(replica_idx - n_probe_parts[posting_idx] + 1, 0)
        row_offset = np.where(column_offset > 0, 0, replica_idx)
        row = (salts[posting_idx] + row_offset) % n_probe_parts[posting_idx]
        column = (salts[posting_idx] + column_offset) % n_parts[posting_idx]
        yield posting_idx, row * n_parts[posting_idx] + column, (
            is_probe[posting_idx] & (row_offset == 0)
        ) * _ASKS


def _search_bucket(
    packets: pa.Table, threshold: Fraction, proposals: int | None
) -> Iterator[Columns]:
    bucket = _PostingBucket(packets, threshold)
    if proposals is None:
        yield from bucket.pairs()
        return
    top_pairs, buffer = np.empty((3, 0), np.int64), []
    for candidates in bucket.pairs(proposals + 1):
        buffer.append(candidates)
        if sum(pairs.shape[1] for pairs in buffer) > max(
            top_pairs.shape[1], _PAIRS_PER_BATCH
        ):
            top_pairs, buffer = (
                _select_closest_pairs(np.hstack([top_pairs, *buffer]), proposals + 1),
                [],
            )
    yield _select_closest_pairs(np.hstack([top_pairs, *buffer]), proposals + 1)
    incomplete_sets = bucket.postings["set"][
        bucket.order[(bucket.flags & _DIVIDED > 0) | ~bucket.asks]
    ]
    yield incomplete_sets, pa.nulls(len(incomplete_sets)), pa.nulls(
        len(incomplete_sets)
    )


def _select_closest_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Deduplicate pairs and keep the `limit` with the smallest bitmap Hamming distance for each later set."""
    pairs = pairs[:, np.lexsort(pairs[[1, 2, 0]])]
    pairs = pairs[:, run_start_mask(pairs[0], pairs[1])]
    return pairs[:, concat_ranges(0, run_sizes(run_start_mask(pairs[0]))) < limit]


class _PostingBucket:
    """The postings of all tiles in one bucket, sorted by tile and set size."""

    def __init__(self, packets: pa.Table, threshold: Fraction):
        postings = flatten_bytes(packets["postings"])[0].view(_POSTING_DTYPE)
        self.bitmaps = flatten_bytes(packets["bitmaps"])[0].view(np.uint64)
        sizes = postings["size"].astype(np.int64)
        widths = _bitmap_words(sizes)
        starts = sizes_to_offsets(widths)[:-1]
        keys = postings["tile"].astype(np.int64) << 31 | sizes
        order = np.argsort(keys)
        self.keys = keys[order]
        self.sizes = sizes[order]
        self.widths = widths[order]
        self.starts = starts[order]
        self.postings = postings
        self.order = order
        self.flags = postings["flags"][order]
        self.asks = self.flags & _ASKS > 0
        self.folds = list(self._folds())
        # Similar sets share at least t / (1 + t) of their combined size, and differ in at most (1 - t) / (1 + t) of it.
        self.gap_share = (1 - threshold) / (1 + threshold)
        size_per_overlap = (1 + threshold) / threshold
        remaining_tokens = self.sizes - postings["place"][order]
        # Positional filter: the largest partner the remaining tokens allow. At the first token, this is the length filter.
        self.largest = np.clip(
            remaining_tokens
            * size_per_overlap.numerator
            // size_per_overlap.denominator
            - self.sizes,
            0,
            2**31 - 1,
        )

    def pairs(self, stop_after: float = math.inf) -> Iterator[np.ndarray]:
        """Yield `(later, earlier, Hamming distance)` for pairs that pass all filters and whose later set is a probe.

        Postings are compared with their nearest neighbours first, then over exponentially wider windows. A posting
        stops probing once it has found `stop_after` pairs, so the work on a cluster of near-duplicates is linear
        rather than quadratic in its size.
        """
        all_idx = np.arange(len(self.keys))
        pair_counts = np.zeros(len(self.keys), np.int64)
        scan_ends = np.searchsorted(
            self.keys, self.keys - self.sizes + self.largest, "right"
        )
        window_start, window_end = 1, 1 + _RUN
        while len(active := np.flatnonzero(all_idx + window_start < scan_ends)):
            starts = active + window_start
            ends = np.minimum(active + window_end, scan_ends[active])
            is_probe = self.asks[active]
            probe_idx = np.flatnonzero(self.asks)
            probe_offsets = sizes_to_offsets(self.asks)
            for small, large in chain(
                self._screened(
                    active[is_probe], all_idx, starts[is_probe], ends[is_probe]
                ),
                self._screened(
                    active[~is_probe],
                    probe_idx,
                    probe_offsets[starts[~is_probe]],
                    probe_offsets[ends[~is_probe]],
                ),
            ):
                small, large, distances = self._filtered(small, large)
                small_postings, large_postings = (
                    self.postings.take(self.order[side]) for side in (small, large)
                )
                for side, later, earlier in (
                    (small, small_postings, large_postings),
                    (large, large_postings, small_postings),
                ):
                    same_id = later["id"] == earlier["id"]
                    is_later = np.where(
                        same_id,
                        later["turn"] > earlier["turn"],
                        later["id"] > earlier["id"],
                    )
                    should_emit = is_later & self.asks[side]
                    np.add.at(pair_counts, side[should_emit], 1)
                    yield np.stack([later["set"], earlier["set"], distances])[
                        :, should_emit
                    ]
            self.asks &= pair_counts < stop_after
            window_start = window_end
            window_end = 1 + (window_end - 1) * _WIDENING

    def _folds(self) -> Iterator[np.ndarray]:
        """Yield all bitmaps XOR-folded to each width used by the prefilter, with one row per word."""
        folded = np.zeros((_SCREEN_WORDS, len(self.keys)), np.uint64)
        active = np.arange(len(self.keys))
        for word in range(self.widths.max(initial=0)):
            active = active[self.widths[active] > word]
            folded[word % _SCREEN_WORDS][active] ^= self.bitmaps[
                self.starts[active] + word
            ]
        yield folded
        while half := len(folded) // 2:
            folded = folded[:half] ^ folded[half:]
            yield folded

    def _screened(
        self,
        smaller: np.ndarray,
        larger: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of `smaller` with its `larger[start:end]`, and yield the pairs that pass the folded-bitmap prefilter.

        Partners are scanned in fixed-size runs to avoid materializing all pairs.
        """
        widths = self.widths[smaller]
        for folded in self.folds:
            selected = np.flatnonzero(
                (np.minimum(widths, _SCREEN_WORDS) == len(folded)) & (starts < ends)
            )
            if not len(selected):
                continue
            windows = sliding_window_view(
                folded.take(np.pad(larger, (0, _RUN)), axis=1), _RUN, axis=1
            )
            n_runs = -((ends[selected] - starts[selected]) // -_RUN)
            max_distances = self._allowed_gaps(
                self.sizes[smaller[selected]], self.sizes[larger[ends[selected] - 1]]
            )
            max_distances = np.minimum(max_distances, 255).astype(np.uint8)
            for batch in bounded_slices(
                n_runs * widths[selected], _PAIRS_PER_BATCH // _RUN
            ):
                parent_idx = np.repeat(selected[batch], n_runs[batch])
                small, run_starts = smaller[parent_idx], starts[
                    parent_idx
                ] + _RUN * concat_ranges(0, n_runs[batch])
                # A uint8 overflow underestimates the distance, which can only cause a false positive.
                distances = sum(
                    np.bitwise_count(run[run_starts] ^ word[small, None])
                    for run, word in zip(windows, folded)
                )
                run_idx, offsets = np.divmod(
                    np.flatnonzero(
                        distances
                        <= np.repeat(max_distances[batch], n_runs[batch])[:, None]
                    ),
                    _RUN,
                )
                positions = run_starts[run_idx] + offsets
                in_range = positions < ends[parent_idx[run_idx]]
                yield small[run_idx[in_range]], larger[positions[in_range]]

    def _allowed_gaps(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes)
            * self.gap_share.numerator
            // self.gap_share.denominator
        )

    def _filtered(self, small: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, ...]:
        passes_positional = self.sizes[small] <= self.largest[large]
        small = small[passes_positional]
        large = large[passes_positional]
        max_distances = self._allowed_gaps(self.sizes[small], self.sizes[large])

        small_widths = self.widths[small]
        large_widths = self.widths[large]
        pair_starts = sizes_to_offsets(small_widths)[:-1]
        xor_words = self.bitmaps[concat_ranges(self.starts[small], small_widths)]
        fold_idx = np.repeat(pair_starts, large_widths) + (
            concat_ranges(0, large_widths) & np.repeat(small_widths - 1, large_widths)
        )
        np.bitwise_xor.at(
            xor_words,
            fold_idx,
            self.bitmaps[concat_ranges(self.starts[large], large_widths)],
        )
        distances = np.add.reduceat(
            np.bitwise_count(xor_words), pair_starts, dtype=np.int64
        )
        return (
            small[distances <= max_distances],
            large[distances <= max_distances],
            distances[distances <= max_distances],
        )
