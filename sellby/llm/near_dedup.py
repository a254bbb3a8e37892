"""Near-duplicate document clustering, using Order MinHash for candidates and banded alignment for verification.

1. Documents with identical shingles collapse into one *node*. Nodes with a matching signature share a bucket.
2. Tasks find edges within each bucket, skipping pairs that are already connected or provably below the threshold,
   so a cluster of n near duplicates takes about n alignments and yields fewer than n edges.
3. A bucket too large for one task is split into partitions that are processed independently. Other hash tables split
   the same cluster differently, so it usually merges into one class (connected component). Only the nodes outside a
   bucket's largest class are then compared against all of its partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.llm.arrays import digest_spans, sizes_to_offsets, parent_indices
from sellby.llm.components import EDGE_SCHEMA, connected_components
from sellby.llm.documents import DOC_KEY, MAX_ID, join_results, select_keyed_texts
from sellby.llm.order_minhash import Shingles, meets_alignment_threshold
from sellby.llm.scratch import Scratch
from sellby.llm.tasks import Columns, map_blocks, map_groups, temp_column_name
from sellby.llm.texts import flatten_bytes, to_list_array, text_blocks
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import top_n_per_key
from sellby.workspace import materialize

_BLOCK_BYTES = 1 << 18
# Per-node overhead, in shingles, when sizing partitions. Caps the nodes per partition, which are screened pairwise.
_NODE_WEIGHT = 200
# Maximum oversized buckets per node in the first pass. Enough to connect a cluster; the final pass covers them all.
_MAX_PARTS_TRIED = 3
_SKETCH_SCHEMA = (
    "id long, tag long, high long, low long, shingles long, signatures array<long>"
)
_DIGEST_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search parameters for near-duplicate detection.

    Two texts match if their sequences of `shingle_words`-word shingles align with at least `threshold` of the
    alignment columns matching. Unless passages were reordered, this equals the Jaccard similarity of the shingles.
    The false-negative rate, i.e. the probability that such a pair shares none of `tables` signatures of `picks`
    shingles each, is about (1 - threshold ** picks) ** tables, or 1 in 100,000 by default. `part_shingles` limits
    memory per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tables: int = 16
    picks: int = 3
    part_shingles: int = 400_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.tables, self.picks, self.part_shingles) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def near_duplicate_classes(
    docs: DataFrame,
    settings: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a class: its connected component in the near-duplicate graph.

    `class_id` is the smallest id in the class, `class_size` is its row count, and `is_representative` marks its first
    document. Texts without words match only identical texts, with null treated as empty. Null ids sort last, so
    `class_id` is null only if all ids in the class are null. Rows with the same id and text get the same result.
    """
    return join_results(
        docs,
        _compute_classes(docs, settings, id_col, text_col).drop("rows"),
        id_col,
        text_col,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one representative row per class (see `near_duplicate_classes`), preserving the input columns."""
    count_col = temp_column_name()
    representatives = _compute_classes(docs, settings, id_col, text_col).filter(
        "is_representative"
    )
    representative_docs = join_results(
        docs,
        representatives.select(*DOC_KEY, F.col("rows").alias(count_col)),
        id_col,
        text_col,
    )
    unique_docs = representative_docs.filter(F.col(count_col) == 1)
    if representatives.filter("rows > 1").isEmpty():
        return unique_docs.drop(count_col)
    return unique_docs.union(
        representative_docs.filter(F.col(count_col) > 1).dropDuplicates(
            [id_col, text_col]
        )
    ).drop(count_col)


def _compute_classes(
    docs: DataFrame, settings: NearDedupConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = select_keyed_texts(docs, id_col, text_col)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.table(
            map_blocks(
                texts, partial(_compute_sketches, settings=settings), _SKETCH_SCHEMA
            )
        )
        unique_sketches = sketches.groupBy(*_DIGEST_COLUMNS).agg(
            F.min(F.struct(*DOC_KEY, "shingles", "signatures")).alias("first"),
            F.count("*").alias("copies"),
        )
        nodes = scratch.numbered(
            unique_sketches.select(*_DIGEST_COLUMNS, "copies", "first.*"),
            "node",
            *DOC_KEY,
        )
        roots = _link_nodes(nodes, texts, settings, scratch)

        nodes = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        classes = nodes.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.sum("copies").alias("class_size"),
        )
        node_classes = join_lookup(
            nodes.select(*_DIGEST_COLUMNS, "root"), classes, ["root"]
        )
        members = join_lookup(
            sketches.groupBy(*DOC_KEY, *_DIGEST_COLUMNS).agg(
                F.count("*").alias("rows")
            ),
            node_classes,
            _DIGEST_COLUMNS,
        )
        return materialize(
            members.select(
                *DOC_KEY,
                "rows",
                F.nullif(F.col("first.id"), F.lit(MAX_ID)).alias("class_id"),
                "class_size",
                (F.struct(*DOC_KEY) == F.col("first")).alias("is_representative"),
            )
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[Columns]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        shingles = Shingles.of(block["text"], settings.shingle_words)
        has_words, (data, offsets) = shingles.counts > 0, flatten_bytes(block["text"])
        digests = digest_spans(
            shingles.hashes, shingles.offsets[:-1], shingles.offsets[1:]
        )
        digests[:, ~has_words] = digest_spans(
            data, offsets[:-1][~has_words], offsets[1:][~has_words]
        )
        signatures = (
            shingles.signatures(settings.tables, settings.picks)[has_words]
            .ravel()
            .view(np.int64)
        )
        signature_lists = to_list_array(
            signatures, sizes_to_offsets(has_words * settings.tables)
        )
        yield *(
            block[name] for name in DOC_KEY
        ), *digests, shingles.counts, signature_lists


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, settings: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the component root of every node that is connected to an earlier node."""
    entries = nodes.select("node", "shingles", F.explode("signatures").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("nodes"), _parts_needed(settings).alias("parts")
    )
    members = scratch.table(
        join_lookup(entries, buckets.filter("nodes > 1").drop("nodes"), ["bucket"])
    )
    candidate_nodes = nodes.select("node", *DOC_KEY).join(members, "node", "left_semi")
    # Rows with the same id and text would otherwise produce duplicate nodes.
    node_texts = scratch.table(
        join_lookup(texts, candidate_nodes, DOC_KEY).select("node", "text").distinct()
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return map_groups(
            join_lookup(tiles, node_texts, ["node"]),
            ["tile"],
            partial(_find_tile_edges, settings=settings),
            EDGE_SCHEMA,
        )

    # The same near duplicates collide in most hash tables, so deduplicate tiles to compare them only once.
    oversized = members.filter("parts > 1")
    first_pass_members = members.filter("parts = 1").unionByName(
        top_n_per_key(oversized, ["node"], _MAX_PARTS_TRIED, "bucket").drop("rank")
    )
    partitions = first_pass_members.groupBy("bucket", _assign_part("parts")).agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    tile_key = F.unhex(F.md5(F.col("nodes").cast("string"))).alias("tile")
    tiles = partitions.select("nodes").distinct().select(tile_key, "nodes")
    tiles = tiles.select(
        "tile", F.explode("nodes").alias("node"), F.lit(True).alias("asks")
    )
    roots = connected_components(
        find_edges(tiles.withColumn("root", F.col("node"))), scratch
    )

    if oversized.isEmpty():
        return roots
    oversized = scratch.table(
        oversized.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    return connected_components(
        find_edges(_tiles_across_parts(oversized, settings)).unionByName(roots), scratch
    )


def _parts_needed(settings: NearDedupConfig) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("shingles") + _NODE_WEIGHT) / settings.part_shingles),
        F.count("*"),
    )


def _assign_part(n_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(n_parts_col))


def _tiles_across_parts(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Build tiles that pair each node outside its bucket's largest class with every node in the bucket."""
    class_sizes = members.groupBy("bucket", "root").count()
    largest_classes = class_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    probes = join_lookup(members, largest_classes, ["bucket"]).filter("root != largest")
    probe_part_counts = probes.groupBy("bucket").agg(
        _parts_needed(settings).alias("shares")
    )

    def assign_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        partition_col, replica_col = (
            ("shares", "parts") if is_probe else ("parts", "shares")
        )
        replica_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)
        )
        replicated = (
            join_lookup(df, probe_part_counts, ["bucket"])
            .withColumn(partition_col, _assign_part(partition_col))
            .withColumn(replica_col, replica_ids)
        )
        tile_key = F.concat_ws(" ", "bucket", "shares", "parts").alias("tile")
        return replicated.select(
            tile_key, "node", F.lit(is_probe).alias("asks"), "root"
        )

    return assign_tiles(probes, is_probe=True).unionByName(
        assign_tiles(members, is_probe=False)
    )


def _find_tile_edges(tile: pa.Table, settings: NearDedupConfig) -> Iterator[Columns]:
    """Yield enough edges to connect each probe node (`asks`) to all its matches, skipping pairs with the same `root`."""
    tile = tile.sort_by([("asks", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    classes = tile["root"].to_numpy().copy()
    shingles = Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
    threshold = Fraction(str(settings.threshold))
    sizes = shingles.counts
    bitmaps = _parity_bitmaps(shingles)
    edges = []
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        candidates = np.flatnonzero(classes[:probe] != classes[probe])
        # The Hamming distance between two bitmaps is a lower bound on the number of gaps in the alignment.
        min_gaps = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        total_sizes = sizes[candidates] + sizes[probe]
        may_match = (
            total_sizes - min_gaps >= settings.threshold * (total_sizes + min_gaps) - 1
        )
        candidates = candidates[may_match][np.argsort(min_gaps[may_match])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if meets_alignment_threshold(
                shingles[probe], shingles[candidate], threshold
            ):
                edges.append(sorted((nodes[probe], nodes[candidate]), reverse=True))
                classes[classes == classes[probe]] = classes[candidate]
                candidates = candidates[classes[candidates] != classes[probe]]
    if edges:
        yield np.transpose(edges)


def _parity_bitmaps(shingles: Shingles) -> np.ndarray:
    """Return one bitmap per text, with a bit set if an odd number of the text's shingles hash to it.

    Bitmaps are sized at several bits per shingle for a text of average length.
    """
    n_texts = len(shingles.counts)
    n_bits = 64 * (len(shingles.hashes) // n_texts // 16 + 1)
    parities = np.zeros(n_texts * n_bits, np.uint8)
    bit_positions = ((shingles.hashes >> 32) * n_bits >> 32).view(np.int64)
    np.add.at(
        parities, parent_indices(shingles.counts) * n_bits + bit_positions, np.uint8(1)
    )
    return np.packbits(parities & 1).view(np.uint64).reshape(n_texts, -1)
