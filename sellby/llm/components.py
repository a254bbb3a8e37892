"""Connected components via the large-star/small-star algorithm (Kiveris et al., 2014), with per-task contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm.scratch import Scratch
from sellby.llm.tasks import Columns, map_blocks
from sellby.operators.lookups import join_lookup

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    Each row of `edges` connects a `node` to a smaller `root`. Components of any size stay distributed across tasks,
    each of which buffers about `edges_per_task` edges at a time.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    while True:
        edges = scratch.table(edges)
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = scratch.table(
            map_blocks(edges.coalesce(n_partitions), contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star_step(_large_star_step(edges))


def _contract_to_stars(edges: pa.Table) -> Columns:
    """Return edges that reduce each component to a star centred on its minimum node."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("as_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("as_node").alias("as_node"), F.count("*").alias("links")
    )
    return degrees.filter("as_node = 1 AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()
