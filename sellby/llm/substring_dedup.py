"""Exact substring deduplication using a bucketed, distributed suffix array.

Only the first `length` bytes of a suffix are compared. Its bucket key is its *anchor* (a minimizer): the minimum hash
of the shorter substrings within those bytes. Equal suffixes share an anchor, as do most adjacent suffixes, so a run of
about a hundred suffixes is shuffled as a single *segment* of text.

1. Emit segment metadata without the bytes. Segments in singleton buckets, most of a corpus, need no sorting.
2. Count and deduplicate segments by a 128-bit digest, then fetch the bytes of one representative each.
3. Sort each bucket's suffixes within a task using deep-shallow sort. Suffixes that share a rank are repeats.
4. Recursively split oversized buckets by repeating these steps on their segments with longer anchors.

The same algorithm finds repeated word n-grams. Each word is then encoded as one eight-byte symbol, its hash, and
lengths and positions are measured in symbols of that `width` instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm import arrays
from sellby.llm.documents import DOC_KEY, join_results, key_columns, select_keyed_texts
from sellby.llm.scratch import Scratch
from sellby.llm.suffix_sort import suffix_ranks
from sellby.llm.tasks import Columns, map_blocks, with_computed_columns
from sellby.llm.texts import (
    Words,
    to_binary_array,
    flatten_bytes,
    list_sizes,
    to_list_array,
    text_blocks,
)
from sellby.operators.lookups import join_lookup
from sellby.workspace import materialize

REPEAT_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_SUFFIXES = 500_000
# Anchor size for each pass, as a percentage of `length`. In the last pass, a bucket holds a single distinct suffix.
_ANCHOR_PERCENTS = (32, 88, 98, 100)
_BLOCK_BYTES = 1 << 16
_SUFFIXES_PER_SORT = 1 << 16
_WORD_WIDTH = 8
_DIGEST_COLUMNS = ("high", "low")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RANGE_SCHEMA = "id long, tag long, start int, end int"
_SEGMENT_SCHEMA = "id long, tag long, start int, size int, anchor long, high long, low long, copies long, recurs boolean"


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = BUCKET_SUFFIXES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Adds `removed_spans`, the maximal removed spans as half-open byte ranges, and `kept`, the remaining bytes.
    `kept` is binary because a span may split a multi-byte character. All occurrences are removed, including the first
    and any that overlap, both within and across documents. A match never crosses a document boundary.

    A repeated passage of short words may fall below the byte threshold. Setting `passage_words` also adds
    `repeated_words`: the maximal half-open ranges of input words covered by a repeated n-gram of that many words.
    Words are lowercased and compared by a 64-bit hash, ignoring separators. This does not affect what is removed.

    Null text is treated as empty, and duplicate rows count as repeats of each other. `bucket_suffixes` bounds
    per-task memory and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    text_bytes = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    key_cols = (
        column.alias(name) for name, column in key_columns(id_col, text_col).items()
    )
    byte_spans_df = _find_repeats(
        docs.select(*key_cols, text_bytes.alias("text")),
        length,
        1,
        bucket_suffixes,
        "removed_spans",
    )
    if passage_words is None:
        annotated_df = join_results(docs, byte_spans_df, id_col, text_col)
    else:
        word_hashes_df = map_blocks(
            select_keyed_texts(docs, id_col, text_col),
            _hash_words,
            "id long, tag long, text binary",
        )
        word_spans_df = _find_repeats(
            word_hashes_df,
            passage_words,
            _WORD_WIDTH,
            bucket_suffixes,
            "repeated_words",
        )
        annotated_df = join_results(
            docs,
            byte_spans_df.join(word_spans_df, list(DOC_KEY), "full"),
            id_col,
            text_col,
        )
        annotated_df = annotated_df.withColumn(
            "repeated_words", F.coalesce("repeated_words", F.array().cast(_SPANS_TYPE))
        )
    return with_computed_columns(
        annotated_df,
        _remove_ranges,
        f"removed_spans {_SPANS_TYPE}, kept binary",
        text=text_bytes,
        ranges=F.col("removed_spans"),
    )


def _find_repeats(
    texts_df: DataFrame, length: int, width: int, bucket_suffixes: int, output_col: str
) -> DataFrame:
    """Return the key of each text that contains repeats, with its sorted, merged repeat ranges in `output_col`."""
    texts_df = texts_df.withColumn("copies", F.lit(1).cast("long"))
    anchor_sizes = sorted(
        {max(1, length * percent // 100) for percent in _ANCHOR_PERCENTS}
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    with Scratch(texts_df.sparkSession, "repeats") as scratch:
        ranges_df = _repeated_ranges(
            texts_df, length, width, anchor_sizes, bucket_suffixes, scratch
        )
        return materialize(
            _merged(ranges_df.distinct()).groupBy(*DOC_KEY).agg(spans.alias(output_col))
        )


def _repeated_ranges(
    texts_df: DataFrame,
    length: int,
    width: int,
    anchor_sizes: Sequence[int],
    bucket_suffixes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the possibly overlapping ranges covered by repeats. Each text counts as `copies` occurrences."""
    anchor_size, *remaining_anchor_sizes = anchor_sizes
    split_segments = partial(
        _segments, length=length, width=width, anchor_size=anchor_size
    )
    segments_df = scratch.table(map_blocks(texts_df, split_segments, _SEGMENT_SCHEMA))
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long"))
    repeated_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .filter("occurrences > 1")
    )
    segments_df = scratch.table(
        join_lookup(
            segments_df, repeated_anchors_df.select("anchor"), ["anchor"], "left_semi"
        )
    )
    segment_texts_df = scratch.table(
        _distinct_segment_texts(segments_df, texts_df, width)
    )

    bucket_sizes_df = segment_texts_df.groupBy("anchor").agg(
        F.sum(F.col("size") - length + 1).alias("suffixes")
    )
    skewed_anchors_df = bucket_sizes_df.filter(
        F.col("suffixes") > bucket_suffixes
    ).select("anchor")
    if not remaining_anchor_sizes or skewed_anchors_df.isEmpty():
        ranges_df = _find_repeats_by_suffix_sort(segment_texts_df, length, width)
    else:
        regular_df, skewed_df = (
            join_lookup(segment_texts_df, skewed_anchors_df, ["anchor"], how)
            for how in ("left_anti", "left_semi")
        )
        skewed_df = skewed_df.drop("anchor", "size")
        skewed_ranges_df = _repeated_ranges(
            skewed_df, length, width, remaining_anchor_sizes, bucket_suffixes, scratch
        )
        ranges_df = _find_repeats_by_suffix_sort(regular_df, length, width).unionByName(
            _merged(skewed_ranges_df)
        )

    joined_df = join_lookup(
        segments_df, ranges_df.toDF(*_DIGEST_COLUMNS, "first", "last"), _DIGEST_COLUMNS
    )
    start = F.col("start")
    return joined_df.select(
        *DOC_KEY,
        (start + F.col("first")).alias("start"),
        (start + F.col("last")).alias("end"),
    )


def _merged(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per text to limit join fan-out for segments with many copies."""
    starts, ends = F.col("start"), F.col("end")
    endpoints_df = ranges_df.groupBy(*DOC_KEY).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return endpoints_df.select(
        *DOC_KEY,
        F.inline(F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))),
    )


def _distinct_segment_texts(
    segments_df: DataFrame, texts_df: DataFrame, width: int
) -> DataFrame:
    """Deduplicate segments and return the text of each, keyed by its digest."""
    distinct_df = segments_df.groupBy(*_DIGEST_COLUMNS, "anchor", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*DOC_KEY, "start")).alias("first"),
    )
    segments_by_text_df = distinct_df.groupBy("first.id", "first.tag").agg(
        F.collect_list(
            F.struct(*_DIGEST_COLUMNS, "anchor", "size", "copies", "first.start")
        ).alias("pieces")
    )
    segments_with_text = F.transform(
        "pieces",
        lambda segment: segment.withField(
            "text", F.substring("text", segment.start * width + 1, segment.size * width)
        ),
    )
    segment_texts_df = join_lookup(
        texts_df.drop("copies"), segments_by_text_df, DOC_KEY
    ).select(F.inline(segments_with_text))
    return segment_texts_df.drop("start").withColumnsRenamed(
        dict(zip(_DIGEST_COLUMNS, DOC_KEY))
    )


def _find_repeats_by_suffix_sort(
    segment_texts_df: DataFrame, length: int, width: int
) -> DataFrame:
    buckets_df = segment_texts_df.groupBy("anchor").agg(
        F.collect_set(F.struct(*DOC_KEY, "copies", "size", "text")).alias("pieces")
    )
    return map_blocks(
        buckets_df, partial(_sort_buckets, length=length, width=width), _RANGE_SCHEMA
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in text_blocks(batches, 4 * _BLOCK_BYTES):
        words = Words.of(pc.utf8_lower(block["text"]))
        yield *(block[name] for name in DOC_KEY), to_binary_array(
            words.hashes(), words.offsets
        )


def _to_symbols(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts as `width`-byte integers, along with each text's offset."""
    data, offsets = flatten_bytes(texts)
    return data.view(f"<u{width}"), offsets // width


def _segments(
    batches: Iterator[pa.RecordBatch], length: int, width: int, anchor_size: int
) -> Iterator[Columns]:
    window_size = length - anchor_size + 1
    for block in text_blocks(batches, _BLOCK_BYTES * width):
        data, offsets = _to_symbols(block["text"], width)
        for chunk_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
            chunk = data[chunk_start : chunk_start + _BLOCK_BYTES + length - 1]
            hashes = _rolling_hashes(chunk, anchor_size)
            anchors = _widen_windows(hashes, 1, window_size, np.minimum)
            is_run_start = arrays.run_start_mask(anchors)
            boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
            is_run_start[
                boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
            ] = True
            # Only periodic text has runs longer than the window. Splitting those yields few distinct segments.
            segments_per_run = -(arrays.run_sizes(is_run_start) // -window_size)
            starts = np.repeat(
                np.flatnonzero(is_run_start), segments_per_run
            ) + window_size * arrays.concat_ranges(0, segments_per_run)
            sizes = np.diff(starts, append=len(is_run_start)) + length - 1
            rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + sizes <= offsets[rows + 1]
            starts, sizes, rows = starts[in_bounds], sizes[in_bounds], rows[in_bounds]
            anchors = anchors[starts]
            yield (
                *(block[name].take(rows) for name in DOC_KEY),
                chunk_start + starts - offsets[rows],
                sizes,
                anchors.view(np.int64),
                *arrays.digest_spans(chunk, starts, starts + sizes),
                block["copies"].take(rows),
                _repeated_anchor_mask(anchors, hashes),
            )


def _repeated_anchor_mask(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag anchors that recur in `hashes`. Only their segments can have internal repeats, as in periodic text."""
    candidates = np.sort(hashes[hashes <= anchors.max(initial=0)])
    return (
        np.searchsorted(candidates, anchors, "right")
        - np.searchsorted(candidates, anchors)
        > 1
    )


def _rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` symbols."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * arrays.GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += right
        return combined

    if data.itemsize == _WORD_WIDTH:
        return arrays.mix64(_widen_windows(data, 1, window_size, combine_hashes))
    width = min(window_size, 8)
    packed = arrays.sliding_uint64(data, "<u8")[: len(data) - width + 1] & (
        (1 << 8 * width) - 1
    )
    return arrays.mix64(_widen_windows(packed, width, window_size, combine_hashes))


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[Columns]:
    for batch in batches:
        suffix_counts = (
            batch["pieces"].flatten().field("size").to_numpy().astype(np.int64)
            - length
            + 1
        )
        bucket_sizes = arrays.run_sums(
            suffix_counts, arrays.sizes_to_offsets(list_sizes(batch["pieces"]))
        )
        for row_slice in arrays.bounded_slices(bucket_sizes, _SUFFIXES_PER_SORT):
            buckets = batch["pieces"][row_slice]
            segments = buckets.flatten()
            data, offsets = _to_symbols(segments.field("text"), width)
            counts = np.diff(offsets) - length + 1
            starts, segment_ids = arrays.concat_ranges(
                offsets[:-1], counts
            ), arrays.parent_indices(counts)
            bucket_ids = arrays.parent_indices(list_sizes(buckets))[segment_ids]
            ranks = suffix_ranks(
                data.view(np.uint8), starts * width, length * width, bucket_ids
            )
            is_repeated = (
                np.bincount(ranks, segments.field("copies").to_numpy()[segment_ids])[
                    ranks
                ]
                > 1
            )
            segment_ids = segment_ids[is_repeated]
            starts = starts[is_repeated] - offsets[segment_ids]
            segment_ids, starts, ends = arrays.merge_ranges(
                segment_ids, starts, starts + length
            )
            yield *(
                segments.field(name).take(segment_ids) for name in DOC_KEY
            ), starts, ends


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in text_blocks(batches, 16 * _BLOCK_BYTES):
        data, text_offsets = flatten_bytes(block["text"])
        ranges = (field.to_numpy() for field in block["ranges"].flatten().flatten())
        rows, starts, ends = arrays.merge_ranges(
            arrays.parent_indices(list_sizes(block["ranges"])), *ranges
        )
        span_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))
        boundaries = np.column_stack(
            [text_offsets[rows] + starts, text_offsets[rows] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield to_list_array(spans, span_offsets), to_binary_array(
            data[keep_mask],
            text_offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets],
        )
