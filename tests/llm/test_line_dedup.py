from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellby.llm import prefix_join, queries
from sellby.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    Document,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    collect_result_rows,
    read_sample_rows,
    tokenize_words,
)
from tests.support import sample_dir, values


def brute_force_line_dedup(
    rows: list[Document], threshold: float
) -> dict[Document, tuple]:
    """Return the deduplicated text, line count and removed line count for each document."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_sets, expected = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            tokens = set(tokenize_words(line))
            if not tokens or not any(
                len(tokens & other) * denominator >= numerator * len(tokens | other)
                for other in seen_sets
            ):
                kept_lines.append(line)
            seen_sets.append(tokens)
        expected[doc_id, text] = (
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return expected


def test_removes_line_at_threshold_even_if_its_match_was_removed(spark):
    rows = [
        (2, "b c d e f\n\n--\n--\nc d e f g h"),
        (1, "a b c d\nA, a; B c D e!\nb c d e"),
    ]
    deduplicated = remove_similar_lines(documents(spark, rows))
    assert values(deduplicated, "doc_id", "kept_text", "n_removed") == [
        (1, "a b c d", 2),
        (2, "\n--\n--\nc d e f g h", 1),
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd", "counter_bits"),
    [(0.8, 4096, 16), (0.8, 8, 2), (0.5, 30, 16)],
)
def test_line_dedup_matches_brute_force(spread_spark, threshold, crowd, counter_bits):
    lines = [generate_text(seed, 1 + seed % 12, vocabulary=25) for seed in range(300)]
    lines += [
        apply_random_edits(generate_text(1, 30), seed, 1 + seed % 7)
        for seed in range(300)
    ]
    # Cover set sizes on both sides of the boundaries where the bitmap width increases.
    lines += [
        apply_random_edits(generate_text(size, size, 10**9), seed, seed)
        for size in (66, 135, 700)
        for seed in range(0, 60, 3)
    ]
    random.Random(0).shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    rows += [
        (-1, rows[3][1]),
        (2_000, generate_text(5, 150_000)),
        (2_001, generate_text(5, 140_000)),
        *make_edge_case_documents(1_000),
    ]
    docs = documents(spread_spark, rows).withColumn("n_lines", F.lit("old"))
    actual = collect_result_rows(
        remove_similar_lines(docs, threshold, counter_bits=counter_bits, crowd=crowd)
    )
    expected = brute_force_line_dedup(rows, threshold)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["kept_text"], row["n_lines"], row["n_removed"]) == expected[
            row["doc_id"], row["text"]
        ]


def test_comparison_count_scales_linearly_with_near_duplicates(monkeypatch):
    threshold = Fraction(4, 5)
    comparison_counts = []
    original_filtered = prefix_join._PostingBucket._filtered

    def count_comparisons(bucket, small, large):
        comparison_counts[-1] += len(small)
        return original_filtered(bucket, small, large)

    monkeypatch.setattr(prefix_join._PostingBucket, "_filtered", count_comparisons)
    for n_sets in (500, 4_000):
        # Each set has one unique token and twenty shared by all sets.
        tokens = np.random.default_rng(0).integers(
            2**63, size=(n_sets, 21), dtype=np.uint64
        )
        tokens[:, 1:] = tokens[0, 1:]
        ids = np.arange(n_sets)
        sizes = np.full(n_sets, 21)
        columns = [ids] * 3 + [
            sizes,
            *prefix_join.compute_set_signatures(tokens.ravel(), sizes, threshold),
            sizes > 0,
        ]
        sets = pa.record_batch(
            columns, ["set", "id", "turn", "size", "prefix", "bitmap", "asks"]
        )
        (packed_postings,) = prefix_join._pack_postings(
            sets, prefix_join._SkewRouting(pd.Series(dtype="int64"), None, None), 1
        )
        comparison_counts.append(0)
        matches = prefix_join._search_bucket(
            pa.table(packed_postings, ["bucket", "postings", "bitmaps"]), threshold, 3
        )
        assert set(next(matches)[0]) == set(range(1, n_sets))
    assert comparison_counts[1] < 2 * 8 * comparison_counts[0]


def test_finds_match_after_early_exit_on_false_positives(spark, monkeypatch):
    """With zeroed bitmaps, any two lines that share a rare word form a candidate pair."""
    original_candidates = prefix_join.PrefixJoin._candidates

    def get_unfiltered_candidates(join, sets, *args):
        return original_candidates(
            join, sets.withColumn("bitmap", F.lit(bytes(8))), *args
        )

    monkeypatch.setattr(
        prefix_join.PrefixJoin, "_candidates", get_unfiltered_candidates
    )
    rows = [(seed, generate_text(seed, 14, vocabulary=20)) for seed in range(400)]
    actual = values(
        remove_similar_lines(documents(spark, rows), counter_bits=16),
        "doc_id",
        "n_removed",
    )
    assert actual == [
        (doc_id, result[-1])
        for (doc_id, _), result in brute_force_line_dedup(rows, 0.8).items()
    ]
    assert {n_removed for _, n_removed in actual} == {0, 1}


def test_query_deduplicates_lines_in_sample_documents(spark):
    expected = brute_force_line_dedup(
        read_sample_rows("documents", "doc_id", "text"), 0.8
    )
    actual = values(
        queries.line_dedup(spark, sample_dir("sf0.001")),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )
    assert actual == [(doc_id, *result) for (doc_id, _), result in expected.items()]
    assert any(row[-1] for row in actual)
