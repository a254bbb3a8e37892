"""Exact top-k inner-product search as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate projects all vectors onto a sphere, where a higher inner product means a shorter distance.

1. Assign vectors and queries to the cell of their nearest pivot, and group neighbouring query cells.
2. Summarize each cell by its size and its *witnesses*, the members nearest to the pivot. Witnesses give an upper
   bound on every query's k-th neighbour distance.
3. Prune with the triangle inequality and bisecting hyperplanes, so that a group needs at most one *ring* (a range of
   distances from the pivot) of each cell, and often none.
4. Replicate each vector only to the groups whose ring contains it, and process each group in tiles of bounded size.

Pruning is effective on clustered data. On uniform high-dimensional data, every group needs nearly all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellby.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges
from sellby.llm.tasks import Columns, map_blocks, map_groups, with_computed_columns
from sellby.llm.texts import list_sizes, to_list_array
from sellby.workspace import materialize

# Limit the broadcast size: at most MAX_WITNESSES vectors per pivot and two ring bounds per pair of pivots.
MAX_PIVOTS = 1024
MAX_WITNESSES = 16
TILE_ROWS = 4096
_MAX_MATRIX_ELEMENTS = 1 << 21
# Exceeds the floating-point rounding error of any distance on the unit sphere.
_TOLERANCE = 1e-6
_TILE_KEY = ["query_block", "data_block"]
_CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    return F.when(
        F.forall(doubles, lambda x: F.abs(x) < math.inf),
        F.transform(doubles, lambda x: F.floor(x * scale)),
    )


def top_k_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each row matching `is_query`, find the top `k` other rows by inner product, or all if there are fewer.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Vectors hold integers (see `quantize`), so scores are
    exact; raises ValueError if they could overflow 64 bits. Ties are broken by ascending id, nulls last. Vectors
    that are null or contain a null are skipped, and shorter vectors are zero-padded. Rows with the same id are not
    deduplicated, and each gets its own ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    valid_df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).filter(F.forall("vector", F.isnotnull))
    valid_df = materialize(valid_df.withColumn("row", F.monotonically_increasing_id()))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, n_queries, dimensions, max_squared_norm = valid_df.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if not n_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    if max_squared_norm >= 2**62:
        raise ValueError("inner products of these vectors may not fit 64 bits")

    n_pivots = min(MAX_PIVOTS, math.isqrt(n_rows))
    sample = (
        valid_df.orderBy(F.xxhash64("id", "vector"))
        .limit(n_pivots)
        .select("vector")
        .toArrow()
    )
    sphere = _SphereProjection(dimensions, math.sqrt(max_squared_norm) or 1)
    pivots = np.unique(sphere.points(sample["vector"].combine_chunks()), axis=0)
    cells = spark.sparkContext.broadcast(_VoronoiCells(sphere, pivots))
    data = _assign_cells(valid_df, cells, as_queries=False)
    queries = _assign_cells(valid_df.filter("asks"), cells, as_queries=True)

    plan = spark.sparkContext.broadcast(
        _plan_groups(data, queries, cells, k, tile_rows)
    )
    tiles = _replicate_data_to_tiles(data, plan).unionByName(
        _replicate_queries_to_tiles(queries, plan.value)
    )
    search_tile = partial(_top_k_in_tile, sphere=sphere, k=k)
    candidates = map_groups(tiles, _TILE_KEY, search_tile, _CANDIDATE_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _SphereProjection:
    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        sizes = list_sizes(vectors)
        # float64 multiplication is faster, and exact as long as every sum fits in 53 bits.
        matrix = np.zeros(
            (len(vectors), self.dimensions),
            np.float64 if self.radius < 2**26 else np.int64,
        )
        matrix[np.arange(self.dimensions) < sizes[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def points(self, vectors: pa.Array, as_queries: bool = False) -> np.ndarray:
        """Project vectors onto the unit sphere by appending a coordinate.

        For data vectors, the extra coordinate brings the norm to 1. Queries are L2-normalized and padded with 0.
        """
        scaled = self.matrix(vectors) / self.radius
        norms = np.linalg.norm(scaled, axis=1, keepdims=True)
        if as_queries:
            return np.hstack(
                [scaled / np.where(norms > 0, norms, 1), np.zeros_like(norms)]
            )
        return np.hstack([scaled, np.sqrt(np.maximum(1 - norms**2, 0))])


@dataclass(frozen=True)
class _VoronoiCells:
    sphere: _SphereProjection
    pivots: np.ndarray


@dataclass(frozen=True)
class _TilePlan:
    """The query group of each cell, the block counts per group, and the ring bounds per group and cell."""

    groups: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of a matrix with one row per record and `columns` columns."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(
                np.full(len(batch), columns), _MAX_MATRIX_ELEMENTS
            )
        )


def _assign_cells(
    df: DataFrame, cells: Broadcast[_VoronoiCells], as_queries: bool
) -> DataFrame:
    def find_nearest_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, len(cells.value.pivots)):
            distances = _pairwise_distances(
                cells.value.sphere.points(batch["vector"], as_queries),
                cells.value.pivots,
            )
            yield distances.argmin(axis=1), distances.min(axis=1)

    return materialize(
        with_computed_columns(
            df, find_nearest_pivots, "cell int, distance double", vector=F.col("vector")
        )
    )


def _plan_groups(
    data: DataFrame,
    queries: DataFrame,
    cells: Broadcast[_VoronoiCells],
    k: int,
    tile_rows: int,
) -> _TilePlan:
    sc = data.sparkSession.sparkContext
    pivots = cells.value.pivots
    data_counts = _cell_sizes(data, len(pivots))
    query_counts = _cell_sizes(queries, len(pivots))
    # Smaller groups have tighter bounds, but each group may need a full copy of the data.
    groups = _group_cells(
        pivots, query_counts, min(tile_rows, math.ceil(query_counts.sum() / 4))
    )
    # Use k + 1 because a query's nearest neighbours may include the query itself.
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "row"))
    nearest = (
        data.select("vector", rank.alias("place"))
        .filter(F.col("place") <= min(k + 1, MAX_WITNESSES))
        .toArrow()
    )
    witnesses = sc.broadcast(
        cells.value.sphere.points(nearest["vector"].combine_chunks())
    )

    def compute_ring_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, len(witnesses.value) + len(groups)):
            points = cells.value.sphere.points(batch["vector"], as_queries=True)
            inner, outer = _query_rings(points, cells.value.pivots, witnesses.value, k)
            query_groups = groups[batch["cell"].to_numpy()]
            for group in np.unique(query_groups):
                low = inner[query_groups == group].min(axis=0)
                high = outer[query_groups == group].max(axis=0)
                candidate_cells = np.flatnonzero(low <= high)
                yield np.full(len(candidate_cells), group), candidate_cells, low[
                    candidate_cells
                ], high[candidate_cells]

    partial_bounds = map_blocks(
        queries, compute_ring_bounds, "group int, cell int, inner double, outer double"
    )
    bounds = (
        partial_bounds.groupBy("group", "cell")
        .agg(F.min("inner"), F.max("outer"))
        .toArrow()
    )
    group, cell, low, high = (column.to_numpy() for column in bounds.columns)
    inner, outer = np.full((2, groups.max() + 1, len(pivots)), np.inf)
    inner[group, cell], outer[group, cell] = low, high
    block_counts = np.ceil(
        np.array([np.bincount(groups, query_counts), np.isfinite(inner) @ data_counts])
        / tile_rows
    ).astype(np.int64)
    return _TilePlan(groups, *block_counts, inner, outer)


def _cell_sizes(df: DataFrame, n_cells: int) -> np.ndarray:
    sizes = np.zeros(n_cells, np.int64)
    for cell, count in df.groupBy("cell").count().collect():
        sizes[cell] = count
    return sizes


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbour tour and split it into groups of about `group_size` queries."""
    distances = _pairwise_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        distances[:, tour[-1]] = np.inf
        tour.append(int(distances[tour[-1]].argmin()))
    groups = np.empty(len(pivots), np.int64)
    groups[tour] = np.unique(
        sizes_to_offsets(query_counts[tour])[:-1] // group_size, return_inverse=True
    )[1]
    return groups


def _query_rings(
    points: np.ndarray, pivots: np.ndarray, witnesses: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return, per query and cell, lower and upper bounds on a neighbour's distance from the cell's pivot."""
    search_radius = (
        np.partition(_pairwise_distances(points, witnesses), k, axis=1)[:, k, None]
        if len(witnesses) > k
        else 2.0
    )
    search_radius = search_radius + _TOLERANCE
    pivot_distances = _pairwise_distances(points, pivots)
    # Hyperplane pruning: a cell lies beyond the bisector of its pivot and the query's nearest pivot.
    nearest_pivot = pivot_distances.argmin(axis=1)
    squared_distance_gap = (
        pivot_distances**2 - pivot_distances.min(axis=1, keepdims=True) ** 2
    )
    in_range = (
        squared_distance_gap
        <= 2 * search_radius * _pairwise_distances(pivots[nearest_pivot], pivots)
        + _TOLERANCE
    )
    return np.where(in_range, pivot_distances - search_radius, np.inf), np.where(
        in_range, pivot_distances + search_radius, -np.inf
    )


def _replicate_data_to_tiles(data: DataFrame, plan: Broadcast[_TilePlan]) -> DataFrame:
    """Replicate each vector once per query block that may need it."""

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        inner = plan.value.inner.T
        outer = plan.value.outer.T
        block_counts = plan.value.query_blocks
        for batch in _slice_batches(batches, len(block_counts) + block_counts.sum()):
            cell = batch["cell"].to_numpy()
            distance = batch["distance"].to_numpy()[:, None]
            in_ring = (inner[cell] <= distance) & (distance <= outer[cell])
            rows, groups = np.nonzero(in_ring)
            data_blocks = np.repeat(
                batch["hash"].to_numpy()[rows] % plan.value.data_blocks[groups],
                block_counts[groups],
            )
            tiles = pa.StructArray.from_arrays(
                [
                    concat_ranges(
                        sizes_to_offsets(block_counts)[groups], block_counts[groups]
                    ),
                    data_blocks,
                ],
                _TILE_KEY,
            )
            yield [to_list_array(tiles, sizes_to_offsets(in_ring @ block_counts))]

    inputs = {
        "cell": F.col("cell"),
        "distance": F.col("distance"),
        "hash": F.xxhash64("row"),
    }
    data_with_tiles = with_computed_columns(
        data,
        assign_tiles,
        "tiles array<struct<query_block: long, data_block: long>>",
        **inputs,
    )
    return data_with_tiles.select(
        "row", "id", "vector", F.lit(False).alias("asks"), F.inline("tiles")
    )


def _replicate_queries_to_tiles(queries: DataFrame, plan: _TilePlan) -> DataFrame:
    """Replicate each query once per data block that its group needs."""
    per_group = sizes_to_offsets(plan.query_blocks), plan.query_blocks, plan.data_blocks
    block_offset, n_query_blocks, n_data_blocks = (
        F.lit(values[plan.groups])[F.col("cell")] for values in per_group
    )
    query_block = (block_offset + F.pmod(F.xxhash64("row"), n_query_blocks)).alias(
        "query_block"
    )
    data_block = F.explode(F.sequence(F.lit(0), n_data_blocks - 1)).alias("data_block")
    return queries.select("row", "id", "vector", "asks", query_block, data_block)


def _top_k_in_tile(
    tile: pa.Table, sphere: _SphereProjection, k: int
) -> Iterator[Columns]:
    is_query = tile["asks"].to_numpy()
    data = tile.filter(~is_query).sort_by("id")
    if not len(data):
        return
    vec_ids = data["id"].combine_chunks()
    row_ids = data["row"].to_numpy()
    matrix = sphere.matrix(data["vector"].combine_chunks())
    for queries in _slice_batches(tile.filter(is_query).to_batches(), len(data)):
        scores = (sphere.matrix(queries["vector"]) @ matrix.T).astype(np.int64)
        not_self = queries["row"].to_numpy()[:, None] != row_ids
        scores[~not_self] = np.iinfo(np.int64).min
        kth_idx = max(len(data) - k, 0)
        kth_score = np.partition(scores, kth_idx, axis=1)[:, kth_idx, None]
        is_tied = scores == kth_score
        query_idx, data_idx = np.nonzero(
            not_self
            & (
                (scores > kth_score)
                | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
            )
        )
        yield queries["row"].take(query_idx), queries["id"].take(
            query_idx
        ), vec_ids.take(data_idx), scores[query_idx, data_idx]
