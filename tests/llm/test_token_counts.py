from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellby.llm import queries
from sellby.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    token_count,
    tokens_in_prefix,
    truncate,
)
from sellby.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_result_rows,
    read_sample_rows,
)
from tests.support import sample_dir, values

TOKENIZER_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
COUNTER = PrefixCounter(TOKENIZER_PATH.read_text())
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,!<|>=-0aeé×ǅ漢🙂\u0301",
    *(
        "  ",
        "\n\n",
        "'re",
        "'ll",
        "'s",
        "the",
        "tion",
        "ing",
        "123",
        "aaaa",
        "====",
        "<|endoftext|>",
        "<|endof",
    ),
]


def count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_prefix_counts_match_reference_tokenizer(texts):
    expected = [[count(text[: i + 1]) for i in range(len(text))] for text in texts]
    assert COUNTER.tables(pa.array(texts, pa.string())).to_pylist() == expected


def test_counts_all_tokens_in_edge_case_and_long_texts(spark):
    rows = [
        (1, generate_text(1, 500_000)),
        (2, "ab" * 40_000),
        (3, " " * 30_000 + "x"),
        *make_edge_case_documents(100),
    ]
    counts_df = prefix_token_counts(
        documents(spark, rows).withColumn("prefix_tokens", F.lit("old")), TOKENIZER_PATH
    )
    actual = collect_result_rows(
        counts_df.withColumn("prefix_tokens", token_count(F.col("prefix_tokens")))
    )
    assert len(actual) == len(rows)
    assert all(row["prefix_tokens"] == count(row["text"]) for row in actual)


def test_truncate_finds_longest_prefix_with_non_monotonic_counts(spark):
    text = "They're internationalization specialists,\n\naren't they?"
    counts = [count(text[:length]) for length in range(len(text) + 1)]
    assert counts != sorted(counts)
    docs_df = documents(spark, [*((budget, text) for budget in range(16)), (5, None)])
    prefix_counts_col = F.col("prefix_tokens")
    budget_col = F.col("doc_id")
    result_df = prefix_token_counts(docs_df, TOKENIZER_PATH).select(
        budget_col,
        truncate(F.col("text"), prefix_counts_col, budget_col),
        tokens_in_prefix(prefix_counts_col, 4 * budget_col),
    )
    max_lengths = [
        max(length for length, num_tokens in enumerate(counts) if num_tokens <= budget)
        for budget in range(16)
    ]
    expected = {
        (budget, text[:length], count(text[: 4 * budget]))
        for budget, length in enumerate(max_lengths)
    }
    assert set(values(result_df)) == expected | {(5, None, 0)}


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(resolve_tokenizer_path(queries.STORAGE_TOKENIZER).read_text())


def test_token_counts_query_matches_reference_on_sample_data(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 512)
        for doc_id, text in rows
    ]
    assert values(queries.token_counts(spark, sample_dir("sf0.001"))) == expected
