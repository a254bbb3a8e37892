"""Line-level near-duplicate removal using an exact set-similarity self-join.

1. Count word frequencies across the corpus and sort each line's distinct words, rarest first.
2. Deduplicate lines with the same word set (by 128-bit digest), keeping the first line as the representative.
3. Generate each set's closest earlier candidates with `PrefixJoin` and verify their Jaccard similarity.
4. One match marks a line as a duplicate, so compare only unmatched lines against all their remaining candidates.

This avoids generating every pair in a cluster of near duplicates, without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm.arrays import (
    run_start_mask,
    mix64,
    sizes_to_offsets,
    parent_indices,
    run_sums,
    concat_ranges,
)
from sellby.llm.documents import DOC_KEY, join_results, select_keyed_texts
from sellby.llm.prefix_join import (
    HOT_TOKEN_THRESHOLD,
    PrefixJoin,
    compute_set_signatures,
)
from sellby.llm.scratch import Scratch
from sellby.llm.tasks import (
    Columns,
    map_blocks,
    stream_groups,
    temp_column_name,
    with_computed_columns,
)
from sellby.llm.texts import (
    WORD_CHARACTER,
    Words,
    to_binary_array,
    flatten_bytes,
    list_sizes,
    to_list_array,
    text_blocks,
)
from sellby.operators.lookups import MAX_BROADCAST_ROWS, broadcast_if_small, join_lookup
from sellby.workspace import materialize

JACCARD_THRESHOLD = 0.8
# Words are counted in a fixed-size hash table, broadcast at one byte per counter. Hash collisions overestimate
# word frequencies; this only affects performance, since any word ordering gives the same result.
COUNTER_BITS = 21
_COUNTERS_PER_ROW = 1 << 13
_BLOCK_BYTES = 1 << 19
_REWRITTEN_SCHEMA = "kept_text string, n_lines long, n_removed long"
_SET_SCHEMA = "high long, low long, id long, tag long, line int, size int, prefix array<long>, bitmap binary"


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    counter_bits: int = COUNTER_BITS,
    crowd: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on line feeds and ordered by document (null ids last), then by position. An earlier line counts
    even if it is also removed. Words are lowercased and compared by 64-bit hash. Lines without words are always kept.

    Adds `kept_text`, `n_lines` and `n_removed`. A null text stays null and has no lines; an empty text has one
    line. Rows with the same id and text are treated as one document and get the same result. `counter_bits` and
    `crowd` (the hot-token threshold) tune join performance and do not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs, id_col, text_col)
    kept_col = temp_column_name()
    with Scratch(docs.sparkSession, "lines") as scratch:
        sets = _distinct_sets(texts, min_similarity, counter_bits, scratch)
        duplicates = _find_duplicate_sets(
            sets, texts, PrefixJoin.sized_for(sets, min_similarity, crowd), scratch
        )
        unique_lines = sets.join(broadcast_if_small(duplicates), "set", "left_anti")
        unique_lines = materialize(
            unique_lines.groupBy(*DOC_KEY).agg(F.collect_list("line").alias(kept_col))
        )

    inputs = {"text": F.make_valid_utf8(text_col), "kept": F.col(kept_col)}
    return with_computed_columns(
        join_results(docs, unique_lines, id_col, text_col),
        _rewrite_texts,
        _REWRITTEN_SCHEMA,
        **inputs,
    ).drop(kept_col)


def _rewrite_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for docs in text_blocks(batches, 4 * _BLOCK_BYTES):
        doc_lines = pc.split_pattern(docs["text"], "\n")
        lines = doc_lines.flatten()
        offsets = sizes_to_offsets(list_sizes(doc_lines))
        keep_mask = ~pc.match_substring_regex(lines, WORD_CHARACTER).to_numpy(
            zero_copy_only=False
        )
        keep_mask[
            offsets[parent_indices(list_sizes(docs["kept"]))]
            + docs["kept"].flatten().to_numpy()
        ] = True
        kept_offsets = sizes_to_offsets(keep_mask)[offsets]
        texts = pc.binary_join(
            to_list_array(lines.filter(keep_mask), kept_offsets),
            pa.scalar("\n", lines.type),
        )
        yield pc.if_else(docs["text"].is_valid(), texts, None), np.diff(
            offsets
        ), np.diff(offsets - kept_offsets)


def _distinct_sets(
    texts: DataFrame, threshold: Fraction, counter_bits: int, scratch: Scratch
) -> DataFrame:
    """Return the first line for each distinct word set, with a set id and its prefix-join signatures."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _frequency_levels(texts, counter_bits)
    )

    def compute_line_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for lines in text_blocks(
            map(_explode_lines, text_blocks(batches, 16 * _BLOCK_BYTES)), _BLOCK_BYTES
        ):
            tokens, sizes = _sort_words_by_frequency(
                _words(lines), broadcast_levels.value
            )
            lines, sizes = (
                lines.drop_columns("text").filter(sizes > 0),
                sizes[sizes > 0],
            )
            digest = (
                run_sums(hashes, sizes_to_offsets(sizes)).view(np.int64)
                for hashes in (tokens, mix64(tokens))
            )
            yield *digest, *lines.columns, sizes, *compute_set_signatures(
                tokens, sizes, threshold
            )

    first_line = F.min(F.struct(*DOC_KEY, "line", "size", "prefix", "bitmap")).alias(
        "first"
    )
    sets = (
        map_blocks(texts, compute_line_signatures, _SET_SCHEMA)
        .groupBy("high", "low")
        .agg(first_line)
        .select("first.*")
    )
    # The upper 32 bits of the document hash break ties between documents with the same id.
    sort_key = F.shiftleft(F.shiftright("tag", 32), 32) + F.col("line")
    sets_with_ids = sets.sortWithinPartitions(*DOC_KEY, "line").withColumn(
        "set", F.monotonically_increasing_id()
    )
    return scratch.table(sets_with_ids.withColumn("turn", sort_key))


def _frequency_levels(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Return the log-scaled word count for each counter in the hash table."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << counter_bits, np.float32)
        for block in text_blocks(batches, _BLOCK_BYTES):
            np.add.at(
                counts,
                _words(block).hashes().view(np.int64) & (len(counts) - 1),
                np.float32(1),
            )
        starts = np.arange(0, len(counts), _COUNTERS_PER_ROW)
        yield starts, to_binary_array(counts, np.append(starts, len(counts)))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = 1.0
        for batch in batches:
            counts = counts + flatten_bytes(batch["counts"])[0].view(
                np.float32
            ).reshape(len(batch), -1).sum(axis=0, dtype=float)
        yield batch["start"][:1], [(5 * np.log2(counts)).astype(np.uint8).tobytes()]

    partial_counts = map_blocks(
        texts.select("text"), count_words, "start long, counts binary"
    )
    level_table = (
        stream_groups(
            partial_counts, ["start"], merge_counts, "start long, levels binary"
        )
        .toArrow()
        .sort_by("start")
    )
    return flatten_bytes(level_table["levels"])[0]


def _explode_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(docs["text"], "\n")
    counts = list_sizes(doc_lines)
    keys = {name: docs[name].take(parent_indices(counts)) for name in DOC_KEY}
    return pa.record_batch(
        {**keys, "line": concat_ranges(0, counts), "text": doc_lines.flatten()}
    )


def _words(batch: pa.RecordBatch) -> Words:
    return Words.of(pc.utf8_lower(batch["text"]))


def _sort_words_by_frequency(
    words: Words, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct word hashes, sorted by frequency level and hash, and their count per line."""
    hashes = words.hashes()
    line_ids = parent_indices(words.counts)
    line_bits = len(words.counts).bit_length()
    sort_keys = (
        line_ids.view(np.uint64) << 8
        | levels[hashes.view(np.int64) & (len(levels) - 1)]
    )
    sort_keys = sort_keys << 56 - line_bits | hashes >> 8 + line_bits
    order = np.argsort(sort_keys)
    is_run_start = run_start_mask(hashes[order], line_ids)
    if not np.array_equal(is_run_start, run_start_mask(sort_keys[order])):
        # Two words in a line collide on the truncated hash in the sort key, so break ties on the full hash.
        order = np.lexsort((hashes, sort_keys))
        is_run_start = run_start_mask(hashes[order], line_ids)
    return hashes[order[is_run_start]], run_sums(
        is_run_start.astype(np.int64), words.offsets
    )


def _find_duplicate_sets(
    sets: DataFrame, texts: DataFrame, prefix_join: PrefixJoin, scratch: Scratch
) -> DataFrame:
    """Return the id of each `set` that is similar to an earlier one. Ids may be repeated."""
    matches: list[DataFrame] = []
    unresolved, n_unresolved = sets, sets.count()
    while True:
        candidates = scratch.table(prefix_join.closest_candidates(unresolved))
        matches.append(
            _verify_candidate_pairs(
                candidates.dropna(), sets, texts, prefix_join.threshold, scratch
            )
        )
        # Only the first pass searches all sets, so only then does running out of candidates prove a set is unique.
        unresolved_ids = (
            candidates.filter("earlier IS NULL").select("later")
            if unresolved is sets
            else unresolved.select("set")
        )
        unresolved_ids = scratch.table(
            unresolved_ids.toDF("set").join(matches[-1], "set", "left_anti")
        )
        unresolved = sets.join(broadcast_if_small(unresolved_ids), "set", "left_semi")
        n_before = n_unresolved
        n_unresolved = unresolved_ids.count()
        # A very large cluster leaves many unresolved lines, the first of each partition, that mostly match each other.
        if not prefix_join.crowd < n_unresolved <= n_before // 2:
            break
    if n_unresolved:
        pairs = scratch.table(
            prefix_join.all_candidates(scratch.table(unresolved), sets)
        )
        matches.append(
            _verify_candidate_pairs(pairs, sets, texts, prefix_join.threshold, scratch)
        )
    return reduce(DataFrame.union, matches)


def _verify_candidate_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return the later `set` of each pair that meets the Jaccard threshold, re-reading words from the documents."""
    candidate_ids = pairs.select(F.explode(F.array("later", "earlier")).alias("set"))
    locations = sets.select("set", *DOC_KEY, "line").join(
        broadcast_if_small(candidate_ids), "set", "left_semi"
    )
    candidate_docs = scratch.table(
        locations.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct("set", "line")).alias("wanted")
        )
    )
    # If there are few candidate documents, prefilter with a broadcast semi join to avoid shuffling the other texts.
    if candidate_docs.count() <= MAX_BROADCAST_ROWS:
        texts = texts.join(F.broadcast(candidate_docs.select("id")), "id", "left_semi")
    words = scratch.table(
        map_blocks(
            join_lookup(texts, candidate_docs, DOC_KEY),
            _read_words,
            "set long, words array<long>",
        )
    )
    # Rows with the same id and text would otherwise produce duplicate lines.
    words = words.distinct()
    for side in ("later", "earlier"):
        pairs = join_lookup(pairs, words.toDF(side, f"{side}_words"), [side])
    overlap = F.size(F.array_intersect("later_words", "earlier_words")).cast("long")
    total_size = F.size("later_words").cast("long") + F.size("earlier_words")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return scratch.table(pairs.filter(is_similar).select(F.col("later").alias("set")))


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for docs in text_blocks(batches, 4 * _BLOCK_BYTES):
        doc_lines = pc.split_pattern(docs["text"], "\n")
        line_refs = docs["wanted"].flatten()
        line_indices = (
            sizes_to_offsets(list_sizes(doc_lines))[
                parent_indices(list_sizes(docs["wanted"]))
            ]
            + line_refs.field("line").to_numpy()
        )
        words = _words(
            pa.record_batch({"text": doc_lines.flatten().take(line_indices)})
        )
        tokens, sizes = _sort_words_by_frequency(words, np.zeros(1, np.uint8))
        yield line_refs.field("set"), to_list_array(
            tokens.view(np.int64), sizes_to_offsets(sizes)
        )
