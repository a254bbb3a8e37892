from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sellby.llm import queries
from sellby.llm.piece_sampling import decode_pieces
from sellby.llm.scratch import Scratch
from sellby.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import apply_random_edits, generate_text
from tests.support import assert_same_rows, make_df, sample_dir, values
from tests.test_recovery import simulate_executor_loss

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept_text int"


def test_each_stage_filters_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    original = generate_text(1, 400)
    benchmark_text = generate_text(2, 12)
    footer = generate_text(3, 9)
    long_text = generate_text(8, 120_000, 10**7)
    near_duplicate = apply_random_edits(original, 1, 2).replace(" w2 ", "\nw2 ")
    rows = [
        (1, original, "aa"),
        (2, f"{generate_text(4, 80)}\n{footer}", None),
        (3, f"{footer}\n{generate_text(5, 80)}", "aa"),
        (4, original, "aa"),
        (5, near_duplicate, "aa"),
        (6, f"{generate_text(6, 80)} {benchmark_text}", "aa"),
        *((7, None, "aa"), (8, "", None), (9, "12 34", "aa"), (10, "w1 и", None)),
        *[(11, "и и и", "bb")] * 2,
        (None, long_text, "aa"),
    ]
    document_rows = [
        (*row, None, row[1] and len(row[1]) or None, "clashes", 0) for row in rows
    ]
    make_df(spark, DOCUMENT_SCHEMA, document_rows).repartition(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert [
        [doc_id for (doc_id,) in values(stage_df, "doc_id")] for stage_df in stage_dfs
    ] == [
        [None, 1, 2, 3, 4, 5, 6, 11, 11],
        [None, 1, 2, 3, 5, 6, 11, 11],
        [None, 1, 2, 3, 6, 11],
        [None, 1, 2, 3, 11],
    ]
    assert all(
        tuple(stage_df.columns) == corpus_pipeline.COLUMNS for stage_df in stage_dfs
    )
    assert stage_dfs[-1].filter("n_chars != length(text) OR lang IS NULL").isEmpty()
    decoded = values(
        decode_pieces(encoded_df, resolve_tokenizer_path(queries.PIECE_MODEL)),
        "doc_id",
        "decoded",
    )
    assert decoded == [
        (None, long_text),
        (1, original),
        (2, rows[1][1]),
        (3, generate_text(5, 80)),
        (11, "и и и"),
    ]


@pytest.mark.parametrize(
    "query",
    [*queries.QUERIES.values(), corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    for name in ("documents", "benchmark", "pages", "embeddings"):
        empty_table = pq.read_schema(
            f"{sample_dir('sf0.001')}/{name}.parquet"
        ).empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.suffix_array_dedup, queries.line_dedup, queries.near_duplicates]
)
def test_recovers_from_executor_loss_after_every_step(spark, monkeypatch, query):
    expected = query(spark, sample_dir("sf0.001")).toArrow()
    original_write = Scratch.table

    def write_with_executor_loss(scratch, df):
        materialized_df = original_write(scratch, df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(Scratch, "table", write_with_executor_loss)
    result_df = query(spark, sample_dir("sf0.001"))
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as scratch:
        part_file = Path(
            scratch.table(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert part_file.exists()
        raise ZeroDivisionError
    assert not part_file.parent.parent.exists()
