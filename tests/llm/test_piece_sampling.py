from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sellby.llm import queries
from sellby.llm.arrays import mix64
from sellby.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from sellby.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_result_rows,
    read_sample_rows,
)
from tests.support import make_df, sample_dir, values

MODEL_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = PieceModel(MODEL_PATH.read_bytes())


def sample(texts: list[str], smoothing: float) -> pa.Array:
    return MODEL.sample(
        pa.array(texts, pa.string()),
        mix64(np.arange(len(texts), dtype=np.uint64)),
        smoothing,
    )


def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
    splits = [
        (REFERENCE_TOKENIZER.piece_to_id(text[:size]), text[size:])
        for size in range(1, len(text) + 1)
    ]
    valid_splits = [
        (piece_id, suffix)
        for piece_id, suffix in splits
        if not REFERENCE_TOKENIZER.is_unknown(piece_id)
    ]
    return (
        [
            (piece_id, *suffix_ids)
            for piece_id, suffix in valid_splits
            for suffix_ids in enumerate_segmentations(suffix)
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize("smoothing", [0.0, 0.2, 1.0])
def test_segmentations_are_sampled_in_proportion_to_weight(smoothing):
    num_samples = 60_000
    segmentations = enumerate_segmentations("▁thé▁▁rest")
    weights = np.array(
        [
            np.exp(smoothing * MODEL.log_probabilities[list(ids)].sum())
            for ids in segmentations
        ]
    )
    expected = num_samples * weights / weights.sum()
    observed = Counter(
        map(tuple, sample(["thé  rest"] * num_samples, smoothing).to_pylist())
    )
    assert set(observed) <= set(segmentations)
    assert all(
        abs(observed[ids] - mean) <= 5 * np.sqrt(mean) + 2
        for ids, mean in zip(segmentations, expected)
    )


def test_word_occurrences_are_sampled_independently():
    (ids,) = sample([" ".join(["there"] * 50)], 0.0).to_pylist()
    assert len(set("|".join(REFERENCE_TOKENIZER.id_to_piece(ids)).split("▁"))) > 10


@settings(max_examples=200)
@given(st.lists(st.text(max_size=30) | st.text(" ▁\nab<s>0x", max_size=30), max_size=4))
def test_text_round_trips_through_model_and_reference_decoders(texts):
    ids = sample(texts, 0.1)
    assert MODEL.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert [
        REFERENCE_TOKENIZER.decode(pieces) if pieces else ""
        for pieces in ids.to_pylist()
    ] == texts


def test_edge_case_and_long_texts_round_trip(spark):
    rows = [
        (1, generate_text(1, 500_000)),
        (2, "a" * 20_000),
        *make_edge_case_documents(100),
    ]
    actual = collect_result_rows(
        decode_pieces(sample_pieces(documents(spark, rows), MODEL_PATH), MODEL_PATH)
    )
    assert len(actual) == len(rows)
    assert all(row["decoded"] == row["text"] and row["lossless"] for row in actual)
    assert {row["text"]: row["piece_ids"] for row in actual if not row["text"]} == {
        None: None,
        "": [],
    }


def test_sampling_depends_only_on_key_and_seed(spark):
    rows = [
        (doc_id, "the interesting international conversation " * 20)
        for doc_id in range(12)
    ]

    def collect_samples(rows, num_partitions, seed):
        return values(
            sample_pieces(documents(spark, rows, num_partitions), MODEL_PATH, seed),
            "doc_id",
            "piece_ids",
        )

    baseline = collect_samples(rows, 1, seed=0)
    assert (
        collect_samples([(99, generate_text(1, 99)), *reversed(rows)], 4, seed=0)[:12]
        == baseline
    )
    assert (
        len({tuple(ids) for _, ids in baseline + collect_samples(rows, 1, seed=1)})
        == 24
    )


def test_decode_skips_control_null_and_out_of_range_ids(spark):
    ids_df = make_df(
        spark,
        "piece_ids array<int>",
        [([1, None, *REFERENCE_TOKENIZER.encode("so far"), -4, 10**6, 2],)],
    )
    assert values(decode_pieces(ids_df, MODEL_PATH), "decoded") == [("so far",)]


def test_sampled_pieces_query_encodes_sample_data_losslessly(spark):
    actual = values(queries.sampled_pieces(spark, sample_dir("sf0.001")))
    assert all(
        len(ids) == num_pieces and lossless for _, ids, num_pieces, lossless in actual
    )
    assert [(row[0], REFERENCE_TOKENIZER.decode(row[1])) for row in actual] == sorted(
        read_sample_rows("documents", "doc_id", "text")
    )
