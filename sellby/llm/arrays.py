"""NumPy utilities for ragged arrays and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Maximum span length in bytes for vectorized hashing. Longer spans are hashed individually.
_SHORT_SPAN = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each `data[start:end]`."""
    words = sliding_uint64(data, "<u8")
    sizes = ends - starts
    size_seeds = mix64(
        np.arange(_SHORT_SPAN + 1, dtype=np.uint64)
        + (seed + 1) * GOLDEN_RATIO_64 % 2**64
    )
    hashes = mix64(
        size_seeds.take(sizes, mode="clip")
        ^ (words[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    )
    active = np.flatnonzero((sizes > 8) & (sizes <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = sizes[active] - offset
        hashes[active] = mix64(
            hashes[active]
            ^ (
                words[starts[active] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        active = active[remaining > 8]
    for span in np.flatnonzero(sizes > _SHORT_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]], seed)
    return hashes


def digest_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each `data[start:end]`, as two rows of signed 64-bit halves."""
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()


def sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte window at each offset of `data` as an integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_sizes(start_mask: np.ndarray) -> np.ndarray:
    """Return the lengths of the runs that begin where `start_mask` is true."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers and return the sorted keys with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the low bits, since sorting values is several times faster than argsort.
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open 32-bit ranges within each group, and return them sorted."""
    starts = np.sort(groups << 32 | starts)
    ends = np.sort(groups << 32 | ends)
    start_mask = np.ones(len(starts), bool)
    start_mask[1:] = starts[1:] > ends[:-1]
    return (
        starts[start_mask] >> 32,
        starts[start_mask] & 0xFFFFFFFF,
        ends[np.roll(start_mask, -1)] & 0xFFFFFFFF,
    )


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized element gets its own slice."""
    prefix_sums = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
