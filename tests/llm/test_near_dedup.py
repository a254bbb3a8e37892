from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sellby.llm import queries
from sellby.llm.components import EDGE_SCHEMA, connected_components
from sellby.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from sellby.llm.order_minhash import Shingles, meets_alignment_threshold
from sellby.llm.scratch import Scratch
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
from tests.support import make_df, sample_dir, values


def compute_alignment_identity(left: list, right: list) -> Fraction:
    """Return the fraction of matching columns in the optimal alignment, using unbanded bit-parallel LCS."""
    masks, row = {}, (1 << len(left)) - 1
    for pos, element in enumerate(left):
        masks[element] = masks.get(element, 0) | 1 << pos
    for element in right:
        match_bits = row & masks.get(element, 0)
        row = ((row + match_bits) | (row - match_bits)) & ((1 << len(left)) - 1)
    lcs_length = len(left) - row.bit_count()
    return Fraction(lcs_length, len(left) + len(right) - lcs_length)


def brute_force_near_dedup(rows: list[Document]) -> dict[Document, tuple]:
    """Return the near-duplicate class ID and class size for each document."""
    token_lists = [tokenize_words(text) for _, text in rows]
    shingles = [
        [" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))]
        for tokens in token_lists
    ]
    shingle_counts, labels = list(map(Counter, shingles)), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = (
            0 < 4 * len(shingles[a]) <= 5 * len(shingles[b]) <= 7 * len(shingles[a])
        )
        is_candidate = is_candidate and 5 * (
            shingle_counts[a] & shingle_counts[b]
        ).total() >= 4 * len(shingles[a])
        if (
            (rows[a][1] or "") == (rows[b][1] or "")
            or is_candidate
            and compute_alignment_identity(shingles[a], shingles[b]) >= Fraction(4, 5)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [doc_id for (doc_id, _), other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return {
        row: (min(set(members) - {None}, default=None), len(members))
        for row, members in zip(rows, member_ids)
    }


@settings(max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 150),
    st.integers(1, 150),
    st.sampled_from([2, 5, 60]),
)
def test_banded_alignment_is_optimal(seed, n, m, alphabet_size):
    rng = random.Random(seed)
    left, right = (
        pa.array(rng.choices(range(alphabet_size), k=size)).to_numpy()
        for size in (n, m)
    )
    identity = compute_alignment_identity(left.tolist(), right.tolist())
    assert meets_alignment_threshold(
        left, right, identity
    ) and not meets_alignment_threshold(left, right, identity + Fraction(1, 10**6))


def test_signature_collision_rate_reflects_content_and_order_similarity():
    words = [f"w{i}" for i in range(900)]
    texts = [words, words[:720], words[450:] + words[:450], words[::-1], words * 2]
    signatures = Shingles.of(pa.array(map(" ".join, texts)), 1).signatures(
        tables=2_000, picks=3
    )
    assert (signatures[1:] == signatures[0]).mean(axis=1) == pytest.approx(
        [0.8**3, 0.25, 0, 0.5**3], abs=0.04
    )


@pytest.mark.parametrize("task_links", [40, 10**6])
def test_connected_components_of_long_chain_and_star(spread_spark, task_links):
    chain = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (300, node) for node in range(200, 260)
    ]
    with Scratch(spread_spark, "test") as scratch:
        roots = values(
            connected_components(
                make_df(spread_spark, EDGE_SCHEMA, edges * 2), scratch, task_links
            )
        )
    assert roots == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 300)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[Document]:
    edit_chain = [generate_text(1, 200)]
    for seed in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    texts = [
        *edit_chain,
        *(
            apply_random_edits(generate_text(2, 150), seed, seed % 7)
            for seed in range(70)
        ),
        *(
            f"{generate_text(3, 100)} {generate_text(seed, 30)}"
            for seed in range(10, 40)
        ),
        f"{generate_text(4, 100)} {generate_text(5, 100)}",
        f"{generate_text(5, 100)} {generate_text(4, 100)}",
        *(
            "two words",
            "Two, WORDS!",
            "words two",
            "la " * 100,
            "la " * 110,
            "la " * 200,
        ),
        *(apply_random_edits(generate_text(6, 15_000), seed, 60) for seed in range(2)),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_documents(1_000)]


@pytest.mark.parametrize("part_shingles", [400_000, 2_000])
def test_near_duplicate_classes_match_brute_force(spread_spark, corpus, part_shingles):
    expected = brute_force_near_dedup(corpus)
    config = NearDedupConfig(part_shingles=part_shingles)
    actual = collect_result_rows(
        near_duplicate_classes(documents(spread_spark, corpus), config)
    )
    assert len(actual) == len(corpus)
    for row in actual:
        assert (row["class_id"], row["class_size"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert row["is_representative"] == (row["class_id"] == row["doc_id"])


def test_drop_near_duplicates_keeps_one_row_per_class(spark, corpus):
    expected = [
        row
        for row, (class_id, _) in brute_force_near_dedup(corpus).items()
        if class_id == row[0]
    ]
    actual = collect_result_rows(drop_near_duplicates(documents(spark, corpus)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)


def test_query_groups_near_duplicates_in_sample_documents(spark):
    expected = brute_force_near_dedup(
        sorted(read_sample_rows("documents", "doc_id", "text"))
    )
    actual = values(
        queries.near_duplicates(spark, sample_dir("sf0.001")),
        "doc_id",
        "class_id",
        "class_size",
    )
    assert actual == [(doc_id, *result) for (doc_id, _), result in expected.items()]
    assert any(size > 1 for _, _, size in actual)
