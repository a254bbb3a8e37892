from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sellby.llm import arrays
from sellby.llm.texts import ChunkCache, Words, flatten_bytes
from tests.llm.support import tokenize_words


@settings(max_examples=100)
@given(st.lists(st.binary(max_size=70) | st.integers(0, 70).map(bytes)))
def test_span_hashes_are_equal_iff_bytes_are_equal(values):
    data, offsets = flatten_bytes(
        pa.array([b"sliced off", *values, *values], pa.binary())[1:]
    )
    hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(values * 2, hashes))) == len(set(values)) == len(set(hashes))


@settings(max_examples=100)
@given(st.lists(st.text("ab1 ,\né")))
def test_tokenization_respects_text_boundaries(texts):
    words = Words.of(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word.encode() for text in texts for word in tokenize_words(text)
    ]


@settings(max_examples=50)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, indices = arrays.sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices)) == sorted(zip(keys, range(len(keys))))


def test_slices_respect_limit_unless_single_element_exceeds_it():
    slices = arrays.bounded_slices(np.array([2, 3, 9, 1, 0, 4, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_cache_computes_each_chunk_once_until_full():
    computed_chunks = []

    def compute(chunks):
        computed_chunks.extend(chunks)
        return list(b"".join(chunks)), list(map(len, chunks))

    cache = ChunkCache(compute, max_bytes=200)
    for chunks in ([b"ab", b"c", b"ab"], [b"c", b"z" * 50], [b"c"]):
        assert bytes(cache.integers(pa.array(chunks))[0].tolist()) == b"".join(chunks)
    assert sorted(computed_chunks) == [b"ab", b"c", b"c", b"z" * 50]
