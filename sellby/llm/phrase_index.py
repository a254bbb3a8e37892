"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table sharded by document, so the postings of a frequent term are spread across the table.
Each row is a *segment*: a few megabytes of documents whose word positions are numbered consecutively.

    id, tag, n_words     the key and word count of each document, in order (see `documents`)
    terms, frequencies   the space-separated distinct terms and their frequencies
    postings             the positions of each term in ascending order, concatenated in term order

Frequencies and postings are little-endian 32-bit integers. Text is ASCII-lowercased and tokenized by `texts.Words`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.llm.arrays import (
    bounded_slices,
    merge_ranges,
    sizes_to_offsets,
    parent_indices,
    sort_with_indices,
    concat_ranges,
)
from sellby.llm.documents import DOC_KEY, select_keyed_texts
from sellby.llm.scratch import LARGE_ROW_PARQUET_OPTIONS
from sellby.llm.tasks import Columns, map_blocks
from sellby.llm.texts import (
    Words,
    to_binary_array,
    distinct,
    flatten_bytes,
    to_list_array,
    text_blocks,
)

SEGMENT_BYTES = 2 << 20
_SEGMENT_SCHEMA = "id array<long>, tag array<long>, n_words array<long>, terms binary, frequencies binary, postings binary"
_CANDIDATES_PER_BATCH = 1 << 20


class Phrases:
    """Query phrases built by sliding a window of `window` words over each text.

    A non-empty text shorter than the window produces a single phrase.
    """

    def __init__(self, names: pa.Array, texts: pa.Array, window: int):
        words = Words.of(pc.ascii_lower(texts))
        self.names = names
        self.vocabulary, self.terms = distinct(words.strings())
        phrase_sizes = np.minimum(words.counts, window)
        phrase_counts = np.where(phrase_sizes > 0, words.counts - phrase_sizes + 1, 0)
        self.texts = parent_indices(phrase_counts)
        self.firsts = concat_ranges(words.offsets[:-1], phrase_counts)
        self.sizes = phrase_sizes[self.texts]


class PhraseIndex:
    """Reader for an index directory written by `build`. An index can be reused across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
    ) -> PhraseIndex:
        """Index every word in `docs` and write the index to a new directory, in a single pass with no shuffle."""
        map_blocks(
            select_keyed_texts(docs, id_col, text_col),
            _build_index_segments,
            _SEGMENT_SCHEMA,
        ).write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the key and `n_words` of each distinct document."""
        return self._segments.select(
            F.inline(F.arrays_zip(*DOC_KEY, "n_words"))
        ).distinct()

    def search(self, phrases: Broadcast[Phrases], slop: int = 0) -> DataFrame:
        """Find in-order matches of each phrase, allowing at most `slop` intervening words in total.

        Each row has the document key, the `name` of the phrase's source text, the half-open range of word positions
        from `start` to `end`, and whether the match is `exact`. Overlapping matches that differ only in their range
        are usually merged into one row.
        """

        def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _SegmentSearch(
                        batch.slice(row, 1), phrases.value, slop
                    ).matches()

        return map_blocks(
            self._segments,
            search_segments,
            "id long, tag long, name string, start int, end int, exact boolean",
        )


def _build_index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in text_blocks(batches, SEGMENT_BYTES):
        words = Words.of(pc.ascii_lower(block["text"]))
        vocabulary, term_ids = distinct(words.strings())
        _, postings = sort_with_indices(term_ids)
        yield (
            *(
                to_list_array(column, _single_run_offsets(column))
                for column in (block["id"], block["tag"], words.counts)
            ),
            pc.binary_join(
                to_list_array(vocabulary, _single_run_offsets(vocabulary)),
                pa.scalar(" ", vocabulary.type),
            ),
            *(
                to_binary_array(values.astype("<u4"), _single_run_offsets(values))
                for values in (np.bincount(term_ids), postings)
            ),
        )


def _single_run_offsets(values: np.ndarray | pa.Array) -> np.ndarray:
    return np.array([0, len(values)])


class _SegmentSearch:
    """Phrase search over one segment. Postings of the query terms are held as sorted `term << 32 | position` keys."""

    def __init__(self, segment: pa.RecordBatch, phrases: Phrases, slop: int):
        self.phrases, self.slop = phrases, slop
        self.keys = [segment[name].flatten() for name in DOC_KEY]
        self.bounds = sizes_to_offsets(segment["n_words"].flatten().to_numpy())
        frequencies, postings = (
            flatten_bytes(segment[name])[0].view("<u4")
            for name in ("frequencies", "postings")
        )
        term_ids = pc.index_in(
            phrases.vocabulary, pc.split_pattern(segment["terms"], " ").flatten()
        )
        term_ids = term_ids.fill_null(len(frequencies)).to_numpy()
        self.frequencies = np.append(frequencies, 0)[term_ids]
        self.list_starts = sizes_to_offsets(self.frequencies)
        self.positions = postings[
            concat_ranges(sizes_to_offsets(frequencies)[term_ids], self.frequencies)
        ].astype(np.int64)
        self.postings = np.append(
            parent_indices(self.frequencies) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def matches(self) -> Iterator[Columns]:
        phrases = self.phrases
        for size in np.unique(phrases.sizes).tolist():
            candidates = np.flatnonzero(phrases.sizes == size)
            for offset in range(size):
                candidates = candidates[
                    self.frequencies[phrases.terms[phrases.firsts[candidates] + offset]]
                    > 0
                ]
            term_ids = phrases.terms[
                phrases.firsts[candidates, None] + np.arange(size)
            ].astype(np.int64)
            for batch in bounded_slices(
                self.frequencies[term_ids].min(axis=1) * (self.slop + 1),
                _CANDIDATES_PER_BATCH,
            ):
                phrase_idx, starts = self._intersect(term_ids[batch])
                yield from self._verify(
                    phrases.texts[candidates[batch]],
                    term_ids[batch],
                    phrase_idx,
                    starts,
                )

    def _intersect(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest term first.

        Return the phrase indices and start positions for which every term is within `slop` of its expected position.
        """
        rarest_offsets, *other_offsets = np.argsort(
            self.frequencies[term_ids], axis=1
        ).T
        rarest_terms = term_ids[np.arange(len(term_ids)), rarest_offsets]
        phrase_idx = parent_indices(self.frequencies[rarest_terms])
        starts = (
            self.positions[
                concat_ranges(
                    self.list_starts[rarest_terms], self.frequencies[rarest_terms]
                )
            ]
            - rarest_offsets[phrase_idx]
        )
        phrase_idx = np.repeat(phrase_idx, self.slop + 1)
        starts = (starts[:, None] - np.arange(self.slop + 1)).ravel()
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in other_offsets:
            expected_positions = starts + offsets[phrase_idx]
            within_slop = (
                self._next(
                    term_ids[phrase_idx, offsets[phrase_idx]], expected_positions
                )
                <= expected_positions + self.slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        return phrase_idx, starts

    def _verify(
        self,
        text_ids: np.ndarray,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[Columns]:
        """Match terms in order from each start, and yield the matches that stay within `slop` and one document."""
        first_term_matches = self._next(term_ids[phrase_idx, 0], starts) == starts
        phrase_idx = phrase_idx[first_term_matches]
        starts = starts[first_term_matches]
        ends = starts + 1
        for next_terms in term_ids.T[1:]:
            ends = self._next(next_terms[phrase_idx], ends) + 1
        doc_idx = np.searchsorted(self.bounds, starts, "right") - 1
        gaps = ends - starts - term_ids.shape[1]
        is_match = (gaps <= self.slop) & (ends <= self.bounds[doc_idx + 1])
        for exact in (True, False):
            if (mask := is_match & ((gaps == 0) == exact)).any():
                pairs, pair_idx = np.unique(
                    doc_idx[mask] << 32 | text_ids[phrase_idx[mask]],
                    return_inverse=True,
                )
                doc_starts = self.bounds[doc_idx[mask]]
                pair_idx, span_starts, span_ends = merge_ranges(
                    pair_idx, starts[mask] - doc_starts, ends[mask] - doc_starts
                )
                span_doc_idx, span_text_ids = np.divmod(pairs[pair_idx], 1 << 32)
                keys = (key.take(span_doc_idx) for key in self.keys)
                yield *keys, self.phrases.names.take(
                    span_text_ids
                ), span_starts, span_ends, np.full(len(span_starts), exact)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range sentinel if there is none."""
        term_keys = term_ids << 32
        return np.minimum(
            self.postings[np.searchsorted(self.postings, term_keys | positions)]
            - term_keys,
            1 << 31,
        )
