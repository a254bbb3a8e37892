from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sellby.llm import queries
from sellby.llm.decontamination import flag_contamination
from sellby.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    collect_result_rows,
    read_sample_rows,
)
from tests.support import make_df, sample_dir, values

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_to_bytes(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple[int, int, list[str]]:
    tokens = tokenize_to_bytes(text)
    hit_positions = set()
    matched_ids = set()
    positions = {token: [] for token in tokens}
    for pos, token in enumerate(tokens):
        positions[token].append(pos)
    for item_id, item_tokens in (
        (item_id, tokenize_to_bytes(item))
        for item_id, item in items
        if tokenize_to_bytes(item)
    ):
        for phrase in (
            item_tokens[i : i + window]
            for i in range(max(len(item_tokens) - window + 1, 1))
        ):
            for start in positions.get(phrase[0], ()):
                remaining = list(phrase)
                for pos in range(start, min(start + len(phrase) + slop, len(tokens))):
                    remaining = remaining[tokens[pos] == remaining[0] :]
                    if not remaining:
                        hit_positions.update(range(start, pos + 1))
                        matched_ids.add(item_id)
                        break
    return (
        len(tokens),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(("slop", "query_bytes"), [(0, 1 << 20), (2, 400)])
def test_contamination_matches_brute_force(spread_spark, slop, query_bytes):
    long_item = generate_text(1, 40)
    repetitive_item = generate_text(2, 30, vocabulary=4)
    items = [
        (9, long_item),
        (10, long_item),
        (10, "Short, É item"),
        (6, repetitive_item),
    ]
    items += [(None, "no name"), (4, None), (5, "?")]
    halves = long_item.split(" ")[:5], long_item.split(" ")[5:10]
    texts = [
        *(" ".join(half) for half in halves * 3),
        f"{generate_text(3, 500_000)}\n{long_item.upper().replace(' ', ' - ')}",
        "a SHORT É ITEM, but no short é item and no name",
        *(apply_random_edits(long_item, seed, 4) for seed in range(20)),
        *(generate_text(seed, 200, vocabulary=4) for seed in range(10, 20)),
    ]
    rows = [
        *enumerate(texts),
        (None, long_item),
        (50, long_item),
        (50, long_item),
        *make_edge_case_documents(100),
    ]
    docs = documents(spread_spark, rows).withColumn("n_hit", F.lit("old"))
    actual = collect_result_rows(
        flag_contamination(
            docs,
            make_df(spread_spark, BENCHMARK_SCHEMA, items),
            10,
            slop,
            query_bytes=query_bytes,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items, 10, slop)
        assert row["contaminated"] == (row["n_hit"] > 0)


def test_persisted_index_distinguishes_exact_and_proximity_matches(spark, tmp_path):
    rows = [
        (1, "red green blue; then red or green, blue"),
        (2, "blue green red"),
        (3, "red green"),
    ]
    docs = documents(spark, rows, partitions=1)
    PhraseIndex.build(docs, f"{tmp_path}/index")
    index = PhraseIndex(spark, f"{tmp_path}/index")
    items = make_df(spark, BENCHMARK_SCHEMA, [(7, "red green blue")])
    actual = values(
        flag_contamination(docs, items, slop=1, index=index), "doc_id", "matches"
    )
    assert actual == [(1, [(0, 3, "7", True), (4, 8, "7", False)]), (2, []), (3, [])]
    assert (
        values(flag_contamination(docs, items.limit(0), index=index), "n_hit")
        == [(0,)] * 3
    )


def test_query_detects_contamination_in_sample_documents(spark):
    items = read_sample_rows("benchmark", "item_id", "text")
    expected = []
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        n_words, n_hit, item_ids = brute_force_contamination(text, items, 10, 0)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert (
        values(queries.benchmark_contamination(spark, sample_dir("sf0.001")))
        == expected
    )
