"""Utilities for converting Arrow text columns to flat byte buffers, words and cacheable chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from sellby.llm.arrays import (
    bounded_slices,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
)

# A word is a run of ASCII alphanumeric and non-ASCII characters.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_PUNCTUATION_BYTES = bytes(byte in b".,;:!?" for byte in range(256))
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most `max_bytes` of text. An oversized row gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for row_slice in bounded_slices(sizes + _ROW_BYTES, max_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at `offsets`."""
    buffers = [
        offsets.astype(np.int64) * values.itemsize,
        np.ascontiguousarray(values).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    return byte_mask(data, _WORD_BYTES)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as spans of `data`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_mask_fn: Callable[[np.ndarray], np.ndarray] = _word_byte_mask,
    ) -> Words:
        """Split `texts` into maximal runs of the bytes selected by `word_mask_fn`."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(empty, texts, empty, space)
        )
        word_mask = word_mask_fn(data)
        starts, ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, word_mask, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return to_binary_array(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def before_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[:-1]` of the bytes that end a digit or Latin-1 letter followed by punctuation."""
    positions = np.flatnonzero(byte_mask(data[1:], _PUNCTUATION_BYTES))
    last_byte = data[positions]
    lead_byte = data[positions - 1]
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_accented = (lead_byte == 0xC3) & (last_byte != 0x97) & (last_byte != 0xB7)
    mask = np.zeros(len(data[1:]), bool)
    mask[positions] = byte_mask(last_byte, _ALPHANUMERIC) | is_accented
    return mask


def split_chunks(
    data: np.ndarray, text_offsets: np.ndarray, split_after: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts by `split_after`, a mask over `data[:-1]`. Return the chunks and each text's first chunk index."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """Cache of the int32 values that `compute` returns for each chunk, keyed by a 128-bit hash of the chunk.

    `compute` takes a list of chunks and returns their concatenated values and the count per chunk. The cache is
    cleared once it exceeds `max_bytes`.
    """

    _ENTRY = np.dtype([("check", np.uint64), ("start", np.uint32), ("size", np.uint32)])

    def __init__(
        self,
        compute: Callable[[list[bytes]], tuple[ArrayLike, ArrayLike]],
        max_bytes: int = 96 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def integers(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for `chunks` and their offsets, computing any cache misses."""
        if len(self._pool) + self._keys.nbytes + self._entries.nbytes > self._max_bytes:
            self._clear()
        unique_chunks, indices = distinct(chunks)
        entries = self._entries_of(unique_chunks)
        sizes = entries["size"].astype(np.int64)
        values = np.frombuffer(self._pool, np.int32)[
            concat_ranges(entries["start"], sizes)
        ]
        data, offsets = flatten_bytes(
            to_binary_array(values, sizes_to_offsets(sizes)).take(indices)
        )
        return data.view(np.int32), offsets >> 2

    def _entries_of(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(chunks)
        keys, checksums = (
            hash_spans(data, offsets[:-1], offsets[1:], seed) for seed in (0, 1)
        )
        order = np.argsort(keys)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._keys, keys[order])
        entries = self._entries.take(positions)
        misses = order[
            ((self._keys[positions] != keys) | (entries["check"] != checksums))[order]
        ]
        if len(misses):
            values, sizes = self._compute(
                chunks.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
            entries["check"][misses], entries["size"][misses] = checksums[misses], sizes
            entries["start"][misses] = (
                len(self._pool) // 4 + sizes_to_offsets(sizes)[:-1]
            )
            self._pool += np.asarray(values, np.int32).tobytes()
            self._keys = np.insert(self._keys, positions[misses], keys[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return entries

    def _clear(self) -> None:
        self._keys, self._entries = np.array([np.iinfo(np.uint64).max]), np.zeros(
            1, self._ENTRY
        )
        self._pool = bytearray()
