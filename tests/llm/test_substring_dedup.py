from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from sellby.llm import queries
from sellby.llm.substring_dedup import remove_repeats
from sellby.llm.suffix_sort import suffix_ranks
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    collect_result_rows,
    read_sample_rows,
    tokenize_words,
)
from tests.support import sample_dir, values


def brute_force_substring_dedup(texts: list[str | None], length: int) -> dict:
    """Map each text to its duplicate byte spans and the bytes left after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[offset : offset + length]
        for data in encoded_texts
        for offset in range(len(data) - length + 1)
    )
    expected = {}
    for text, data in zip(texts, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if ngram_counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        expected[text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return expected


def brute_force_repeated_passages(texts: list[str | None], length: int) -> dict:
    """Map each text to the word spans covered by repeated n-grams of `length` words."""
    tokenized_texts = [tuple(tokenize_words(text)) for text in texts]
    ngram_counts = Counter(
        words[offset : offset + length]
        for words in tokenized_texts
        for offset in range(len(words) - length + 1)
    )
    expected = {}
    for text, words in zip(texts, tokenized_texts):
        duplicate_mask = bytearray(len(words))
        for offset in range(len(words) - length + 1):
            if ngram_counts[words[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        expected[text] = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
    return expected


@pytest.mark.parametrize("depth", [1, 2, 7, 8, 17, 60])
def test_suffix_ranks_match_naive_sort(depth):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.integers(0, 256, 50, np.uint8), 120)
    data[rng.integers(0, len(data), 90)] = rng.integers(0, 256, 90)
    data[-300:] = 0
    starts = np.arange(len(data) - depth + 1)
    buckets = rng.integers(0, 2, len(starts))
    keys = [
        (bucket, data[offset : offset + depth].tobytes())
        for bucket, offset in zip(buckets, starts)
    ]
    min_rank_by_key = {
        key: rank for rank, key in reversed(list(enumerate(sorted(keys))))
    }
    assert suffix_ranks(data, starts, depth, buckets).tolist() == [
        min_rank_by_key[key] for key in keys
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(400, 500_000), (60, 40), (3, 500_000)]
)
def test_substring_dedup_matches_brute_force(spread_spark, length, bucket_suffixes):
    passage = generate_text(1, 300)
    texts = [
        f"<{passage[:length]}>",
        f"({passage[:length]})",
        f"[{passage[500 : 499 + length]}]",
        f"{{{passage[500 : 499 + length]}}}",
        # These halves would be duplicates only if matches crossed document boundaries.
        *(
            generate_text(2, 300)[offset : offset + length // 2 + 1]
            for offset in (0, length // 2 + 1)
        ),
        generate_text(2, 300),
        f"{generate_text(3, 150)} é {generate_text(4, 50)} {generate_text(3, 150)} è",
        "a" * length,
        "b" * (length + 1),
        "cde" * length,
        f"{generate_text(5, 40_000)} {generate_text(6, 200)} {generate_text(7, 9_000)}",
        "z" * 150_000,
        *(apply_random_edits(generate_text(6, 200), seed, 2) for seed in range(45)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(1_000)]
    expected = brute_force_substring_dedup([text for _, text in rows], length)
    actual = collect_result_rows(
        remove_repeats(
            documents(spread_spark, rows), length, bucket_suffixes=bucket_suffixes
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept"],
        ) == expected[row["text"]]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(51, 500_000), (12, 40), (1, 500_000)]
)
def test_repeated_passages_match_brute_force(spread_spark, length, bucket_suffixes):
    # Synthetic test data.
    words = [f"é{i}" for i in range(400)]
    texts = [
        " ".join(["before", *words[:length]]),
        ",\n".join([*words[:length], "after"]).upper(),
        *(
            " ".join([sentinel, *words[100 : 99 + length], sentinel * 2])
            for sentinel in "pq"
        ),
        # These halves would be duplicates only if matches crossed document boundaries.
        *(
            " ".join(words[offset : offset + length // 2 + 1])
            for offset in (200, 201 + length // 2)
        ),
        " ".join(words[200:]),
        f"{generate_text(3, 60)} {generate_text(4, 50)} {generate_text(3, 60)}",
        "a " * length,
        "b " * (length + 1),
        f"{generate_text(5, 65_500)} {generate_text(6, 200)} {generate_text(7, 900)}",
        *(apply_random_edits(generate_text(6, 200), seed, 4) for seed in range(25)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(1_000)]
    expected_passages = brute_force_repeated_passages(
        [text for _, text in rows], length
    )
    expected_dedup = brute_force_substring_dedup([text for _, text in rows], 400)
    docs_df = documents(spread_spark, rows)
    actual = collect_result_rows(
        remove_repeats(docs_df, bucket_suffixes=bucket_suffixes, passage_words=length)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert [
            tuple(span.values()) for span in row["repeated_words"]
        ] == expected_passages[row["text"]]
        assert (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept"],
        ) == expected_dedup[row["text"]]


def test_dedup_query_reports_repeated_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic test data.
    long_passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {long_passage} two",
        f"three {long_passage} four",
        f"one {short_passage} two",
        f"three {short_passage} four",
        generate_text(1, 500),
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(
        queries.suffix_array_dedup(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
    )
    assert actual == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]


def test_dedup_query_matches_brute_force_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected_dedup = brute_force_substring_dedup([text for _, text in rows], 400)
    expected_passages = brute_force_repeated_passages([text for _, text in rows], 51)
    expected = []
    for doc_id, text in sorted(rows):
        num_bytes, (spans, deduped_bytes) = len(text.encode()), expected_dedup[text]
        num_repeated_words = sum(end - start for start, end in expected_passages[text])
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduped_bytes),
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
                num_repeated_words,
            )
        )
    assert any(row[2] for row in expected)
    assert values(queries.suffix_array_dedup(spark, sample_dir("sf0.001"))) == expected
