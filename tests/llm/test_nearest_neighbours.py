from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellby.llm import nearest_neighbours, queries
from sellby.llm.nearest_neighbours import quantize, top_k_neighbours
from tests.llm.support import read_sample_rows
from tests.support import make_df, sample_dir, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_nearest_neighbours(
    rows: list[tuple], query_modulus: int, k: int
) -> Counter:
    rows, expected = [
        row for row in rows if row[1] is not None and None not in row[1]
    ], Counter()
    for i, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % query_modulus == 0:
            candidates = rows[:i] + rows[i + 1 :]
            scored = [
                (vec_id, sum(x * y for x, y in zip(query, vector)))
                for vec_id, vector in candidates
            ]
            scored.sort(
                key=lambda neighbour: (
                    -neighbour[1],
                    neighbour[0] is None,
                    neighbour[0] or 0,
                )
            )
            expected.update(
                (query_id, rank, *neighbour)
                for rank, neighbour in enumerate(scored[:k], 1)
            )
    return expected


def generate_clustered_vectors(num_vectors: int) -> list[list[int]]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        (
            centroids[rng.integers(0, 12, num_vectors)]
            + rng.normal(0, 4, (num_vectors, 6))
        )
        .astype(int)
        .tolist()
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(600),
        (np.random.default_rng(1).normal(size=(600, 3)) * np.arange(600)[:, None])
        .astype(int)
        .tolist(),
        np.random.default_rng(2).integers(-1, 2, (300, 2)).tolist() + [[1, 1]] * 300,
        np.random.default_rng(3).integers(2**29, 2**29 + 3, (200, 4)).tolist(),
    ],
    ids=["clusters", "uneven norms", "ties and copies", "beyond 53 bits"],
)
def test_top_k_neighbours_matches_brute_force(spread_spark, vectors):
    edge_cases = [
        (700, None),
        (707, [1, None]),
        (714, []),
        (721, [5]),
        (None, vectors[0]),
        (7, vectors[7]),
        (14, vectors[1]),
    ]
    rows = [*enumerate(vectors), *edge_cases]
    embeddings_df = make_df(spread_spark, EMBEDDING_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("id", "row", "cell", "score")}
    )
    result_df = top_k_neighbours(
        embeddings_df, F.col("vec_id") % 7 == 0, 4, tile_rows=40
    )
    assert Counter(values(result_df)) == brute_force_nearest_neighbours(rows, 7, 4)


def test_clustered_vectors_are_replicated_to_few_query_blocks(spark, monkeypatch):
    tiled_dfs = []
    original_map_groups = nearest_neighbours.map_groups
    monkeypatch.setattr(
        nearest_neighbours,
        "map_groups",
        lambda df, *args: tiled_dfs.append(df) or original_map_groups(df, *args),
    )
    top_k_neighbours(
        make_df(
            spark, EMBEDDING_SCHEMA, list(enumerate(generate_clustered_vectors(3_000)))
        ),
        F.col("vec_id") % 5 == 0,
        3,
        tile_rows=60,
    )
    num_replicas, num_blocks = (
        tiled_dfs[0]
        .filter("NOT asks")
        .agg(F.count("*"), F.count_distinct("query_block"))
        .first()
    )
    assert num_blocks >= 10 and num_replicas < 0.3 * 3_000 * num_blocks


def test_returns_all_candidates_when_fewer_than_k_and_rejects_overflow(spark):
    assert (
        values(
            top_k_neighbours(
                make_df(spark, EMBEDDING_SCHEMA, [(0, [0])]), F.lit(True), 5
            )
        )
        == []
    )
    assert values(
        top_k_neighbours(
            make_df(spark, EMBEDDING_SCHEMA, [(0, [2]), (1, [-3])]),
            F.expr("vec_id = 0"),
            5,
        )
    ) == [(0, 1, 1, -6)]
    with pytest.raises(ValueError, match="64 bits"):
        top_k_neighbours(
            make_df(spark, EMBEDDING_SCHEMA, [(0, [2**40])]), F.lit(True), 5
        )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = list(
        enumerate(
            [[0.5, -0.001, 0.0039], [1.0, math.nan], [-math.inf], [1.0, None], None]
        )
    )
    result_df = make_df(spark, "n int, v array<float>", rows).select(
        "n", quantize(F.col("v"))
    )
    assert [vector for _, vector in values(result_df)] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_nearest_neighbours_query_matches_brute_force_on_sample_data(spark):
    rows = [
        (vec_id, [math.floor(256 * x) for x in v])
        for vec_id, v in read_sample_rows("embeddings", "vec_id", "embedding")
    ]
    result_df = queries.nearest_neighbours(spark, sample_dir("sf0.001"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(values(result_df)) == brute_force_nearest_neighbours(rows, 50, 5)
