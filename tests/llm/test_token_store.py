from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sellby.llm import queries
from sellby.llm.grammar import Grammar
from sellby.llm.token_store import Encoder, TokenStore, write_token_store
from sellby.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, values

TOKENIZER_PATH = resolve_tokenizer_path(queries.STORAGE_TOKENIZER)
TOKENIZER_PATHS = [TOKENIZER_PATH, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)]
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(str(path)) for path in TOKENIZER_PATHS
}
ENCODERS = {path: Encoder(path.read_text()) for path in TOKENIZER_PATHS}
FRAGMENTS = [
    *" \n\t\xa0'.,!<|0aeEé×İΣ漢🙂\u0301\u0338",
    *("'re", "'S", " The", "tion", "12", " J\u030c", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def encode_with_reference(text: str | None, path=TOKENIZER_PATH) -> list[int]:
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400)
@given(
    st.sampled_from(TOKENIZER_PATHS),
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        max_size=4,
    ),
)
def test_token_ids_match_reference_tokenizer(path, texts):
    ids, offsets = ENCODERS[path].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_with_reference(t, path) for t in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 9),
    st.integers(-3, 200),
    st.integers(-3, 400),
)
def test_grammar_extracts_arbitrary_ranges(pattern, repeats, start, stop):
    ids = pattern * repeats
    grammar = Grammar.compress(np.array(ids, np.int32), min_uses=2, min_gain=0)
    assert grammar.extract(0, len(grammar)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[max(start, 0) : max(stop, 0)]


def test_grammar_prefers_more_frequent_overlapping_pair():
    grammar = Grammar.compress(
        np.array([1, 2, 3, 7, 1, 2, 3, 8, 2, 3, 9]), min_uses=2, min_gain=0
    )
    assert grammar.rules.tolist() == [[2, 3], [1, 10]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [11, 7, 11, 8, 10, 9]


@pytest.mark.parametrize(
    "pattern", [np.array([5]), np.random.default_rng(0).permutation(500)]
)
def test_repeated_pattern_compresses_to_near_pattern_length(pattern):
    grammar = Grammar.compress(np.tile(pattern, 100_000 // len(pattern)))
    assert len(grammar.sequence) + len(grammar.rules) < len(pattern) + 100


def test_store_writes_all_rows_in_order_and_supports_range_reads(
    spread_spark, tmp_path
):
    rows = [
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(40, -5, -1)),
        (7, generate_text(0, 30_000)),
        *make_edge_case_documents(100),
    ]
    write_token_store(
        documents(spread_spark, rows),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=2,
        shard_tokens=3_000,
    )
    store = TokenStore(spread_spark, str(tmp_path))
    offsets, doc_ids, lengths, ids = zip(
        *values(store.documents(), "start", "doc_id", "n_tokens", "ids")
    )
    assert list(doc_ids) == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(offsets) == [0, *accumulate(lengths[:-1])] and list(lengths) == list(
        map(len, ids)
    )
    assert sorted(zip(doc_ids, ids), key=str) == sorted(
        ((doc_id, [*encode_with_reference(text), 2]) for doc_id, text in rows), key=str
    )

    token_stream = [token for tokens in ids for token in tokens]
    for start, stop in [
        (0, 1),
        (12_345, 140_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (50, 50),
    ]:
        assert [
            token for _, chunk in values(store.tokens(start, stop)) for token in chunk
        ] == token_stream[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spread_spark, rows[:1]), str(tmp_path), TOKENIZER_PATH, end_id=2
        )


def test_token_store_query_matches_reference_on_sample_data(spark):
    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array([*encode_with_reference(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert values(queries.token_store(spark, sample_dir("sf0.001"))) == expected
