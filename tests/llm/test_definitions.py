"""Check that queries with a reference SQL definition return exactly the same rows as that SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from sellby.definitions import render_definition_sql
from sellby.llm import queries
from sellby.llm.__main__ import main
from tests.support import assert_same_rows, sample_dir


def run_definition_sql(query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir('sf0.01')}/{table}.parquet')"
            )
        return pa.table(conn.sql(render_definition_sql(query_name)))


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.nearest_neighbours]
)
def test_query_matches_sql_definition(spark, query):
    assert_same_rows(
        query(spark, sample_dir("sf0.01")), run_definition_sql(query.__name__)
    )


def test_cli_output_matches_sql_definition(spark, tmp_path):
    main(
        [
            "url_verdicts",
            "--data",
            sample_dir("sf0.01"),
            "--out",
            f"{tmp_path}/verdicts",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), run_definition_sql("url_verdicts")
    )
