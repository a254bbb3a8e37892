"""Reproducible, lossless sampling of SentencePiece segmentations (subword regularization; Kudo, 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths that reach each
position, and backward sampling then draws one path in proportion to its weight. Each draw is a hash of the row key,
the seed and the position, so results are independent of partitioning, row order and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sellby.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from sellby.llm.tasks import Columns, with_computed_columns
from sellby.llm.texts import (
    to_binary_array,
    split_chunks,
    distinct,
    flatten_bytes,
    list_sizes,
    text_blocks,
)

SMOOTHING = 0.5
_BLOCK_BYTES = 2 << 20
# A log weight low enough that byte fallback is used only for characters that no piece covers.
_BYTE_FALLBACK_WEIGHT = -1000.0
_PROBABILITY_BITS = 30


def sample_pieces(
    docs: DataFrame,
    model_path: str | Path,
    seed: int = 0,
    smoothing: float = SMOOTHING,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of each text, and `lossless`, whether it decodes to the original text.

    A segmentation is drawn in proportion to the product of its piece probabilities raised to the power `smoothing`:
    0 samples uniformly, and high values favor the most likely segmentation. Use a different `seed` for each epoch.
    Texts are not normalized. Null text produces null ids, and empty text an empty array. Rows with the same key
    (including null) and the same text get the same ids.
    """
    if not 0 <= smoothing <= 20:
        raise ValueError("smoothing must be between 0 and 20")
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            ids = model.value.sample(
                block["text"], block["seed"].to_numpy().view(np.uint64), smoothing
            )
            yield ids, pc.equal(model.value.decode(ids), block["text"]).fill_null(True)

    inputs = {
        "text": F.col(text_col).cast("binary"),
        "seed": F.xxhash64(F.col(key_col).cast("string"), F.lit(seed)),
    }
    return with_computed_columns(
        docs, encode_batches, "piece_ids array<int>, lossless boolean", **inputs
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column.

    A null array decodes to null. Null, control and unknown ids are skipped.
    """
    model = df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in bounded_slices(list_sizes(batch["ids"]), _BLOCK_BYTES):
                yield [model.value.decode(batch["ids"][row_slice])]

    decoded_df = with_computed_columns(
        df, decode_batches, "decoded binary", ids=F.col(ids_col)
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


class PieceModel:
    """A SentencePiece vocabulary stored as byte strings with log probabilities.

    Unigram models provide the probabilities. BPE models only rank their pieces, so probabilities are derived from
    the ranks using Zipf's law. The whitespace marker is mapped to a space, so a literal marker in the input is
    encoded with byte fallback and round-trips unchanged.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self.adds_space = model.encode("a", out_type=str)[0].startswith("▁")
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in reserved_checks)
        ]
        id_to_bytes = {
            piece: model.id_to_piece(piece).replace("▁", " ").encode()
            for piece in normal_ids
        }
        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, np.rint(scores)):
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.log_probabilities = np.zeros(len(model))
        self.log_probabilities[normal_ids] = scores

        id_to_bytes = {
            int(piece): bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        } | id_to_bytes
        self.spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in range(len(model) + 1)],
            pa.large_binary(),
        )
        self._index(id_to_bytes)

    def _index(self, id_to_bytes: dict[int, bytes]) -> None:
        """Record the byte pairs that occur inside pieces, and build a trie of the reversed pieces.

        `steps[i]` is the transition into node `i`, encoded as `parent * 256 + byte`. The root is -1.
        """
        self.inner_pairs = np.zeros(1 << 16, bool)
        transitions = {byte - 256: byte for byte in range(256)}
        node_to_piece: dict[int, int] = {}
        for piece, piece_bytes in id_to_bytes.items():
            node = -1
            for byte in reversed(piece_bytes):
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            node_to_piece[node] = piece
            for first, second in zip(piece_bytes, piece_bytes[1:]):
                self.inner_pairs[first << 8 | second] = True
        self.steps = pd.Index(list(transitions))
        self.node_pieces = np.array(
            [node_to_piece.get(node, -1) for node in range(len(transitions))], np.int32
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, smoothing: float) -> pa.Array:
        """Sample one segmentation per text.

        The lattice splits into independent chunks at boundaries that no piece can span, which are mostly spaces.
        """
        data, text_offsets = flatten_bytes(texts)
        if self.adds_space:
            non_empty = np.diff(text_offsets) > 0
            data = np.insert(data, text_offsets[:-1][non_empty], ord(" "))
            text_offsets = text_offsets + sizes_to_offsets(non_empty)
        chunks, first_chunk_idx = split_chunks(
            data,
            text_offsets,
            ~self.inner_pairs[data[:-1].astype(np.uint16) << 8 | data[1:]],
        )
        ids = np.full(len(data), -1, np.int32)
        chunk_offsets = flatten_bytes(chunks)[1]
        log_weights = smoothing * self.log_probabilities
        log_weights[self.byte_ids] = _BYTE_FALLBACK_WEIGHT
        chunk_seeds = np.repeat(
            seeds - text_offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64,
            np.diff(first_chunk_idx),
        )
        for batch in bounded_slices(np.diff(chunk_offsets), _BLOCK_BYTES):
            unique_chunks, chunk_idx = distinct(chunks[batch])
            _Lattice(self, unique_chunks, log_weights).sample(
                chunk_idx, chunk_offsets[1:][batch], chunk_seeds[batch], ids
            )
        piece_starts = np.flatnonzero(ids >= 0)
        list_offsets = pa.array(np.searchsorted(piece_starts, text_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, ids[piece_starts], mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        empty_id = len(self.spellings) - 1
        pieces = ids.flatten().fill_null(empty_id).to_numpy()
        data, piece_offsets = flatten_bytes(
            self.spellings.take(
                np.where((pieces >= 0) & (pieces < empty_id), pieces, empty_id)
            )
        )
        text_offsets = piece_offsets[sizes_to_offsets(list_sizes(ids))]
        if self.adds_space:
            has_leading_space = np.diff(text_offsets) > 0
            has_leading_space[has_leading_space] = data[
                text_offsets[:-1][has_leading_space]
            ] == ord(" ")
            data = np.delete(data, text_offsets[:-1][has_leading_space])
            text_offsets = text_offsets - sizes_to_offsets(has_leading_space)
        return pc.if_else(ids.is_valid(), to_binary_array(data, text_offsets), None)

    def pieces_ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Find the pieces that end at each position in `ends` and are at most `max_sizes` bytes long.

        Yield `(size, indices into ends, piece ids)` for each piece size, starting from 1.
        """
        active = np.arange(len(ends))
        nodes = data[ends - 1].astype(np.int64)
        size = 1
        while len(active):
            pieces = self.node_pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield size, active[matched], pieces[matched]
            size += 1
            nodes = self.steps.get_indexer(nodes * 256 + data[ends[active] - size])
            remaining = np.flatnonzero((nodes >= 0) & (max_sizes[active] >= size))
            active = active[remaining]
            nodes = nodes[remaining]


class _Lattice:
    """Forward-filtered segmentation lattices for distinct chunks.

    A node is the position after a byte, and node -1 is the start of every chunk. Nodes are numbered by position and
    then by chunk, longest first, so that each step of the forward pass operates on a contiguous slice.
    The incoming edges of node `i` are `firsts[i]:firsts[i + 1]`, longest piece first.
    """

    def __init__(self, model: PieceModel, chunks: pa.Array, log_weights: np.ndarray):
        data, chunk_offsets = flatten_bytes(chunks)
        chunk_sizes = np.diff(chunk_offsets)
        longest_first = np.argsort(-chunk_sizes)
        level_sizes = np.cumsum(np.bincount(chunk_sizes)[::-1])[::-1][1:]
        level_offsets = sizes_to_offsets(level_sizes)
        depths = parent_indices(level_sizes) + 1
        chunk_ranks = concat_ranges(0, level_sizes)
        self.last_nodes = level_offsets[chunk_sizes - 1] + np.argsort(longest_first)
        self.piece_sizes = np.diff(flatten_bytes(model.spellings)[1])

        matches = list(
            model.pieces_ending_at(
                data, chunk_offsets[longest_first][chunk_ranks] + depths, depths
            )
        )
        in_degrees = np.bincount(np.concatenate([nodes for _, nodes, _ in matches]))
        self.firsts = sizes_to_offsets(in_degrees)
        self.pieces, self.sources = np.empty(self.firsts[-1], np.int32), np.empty(
            self.firsts[-1], np.int64
        )
        next_free_edge = self.firsts[:-1].copy()
        while matches:
            size, nodes, pieces = matches.pop()
            edges = next_free_edge[nodes]
            source_depths = depths[nodes] - size
            self.pieces[edges] = pieces
            self.sources[edges] = np.where(
                source_depths > 0,
                level_offsets[source_depths - 1] + chunk_ranks[nodes],
                -1,
            )
            next_free_edge[nodes] = edges + 1
        self._filter(log_weights[self.pieces], level_offsets, in_degrees)

    def _filter(
        self, edge_scores: np.ndarray, level_offsets: np.ndarray, in_degrees: np.ndarray
    ) -> None:
        """Sum the path weights into each node, and store the cumulative fixed-point edge probabilities in `ladder`."""
        forward_scores = np.zeros(len(in_degrees) + 1)
        for low, high in zip(level_offsets[:-1].tolist(), level_offsets[1:].tolist()):
            edges = slice(self.firsts[low], self.firsts[high])
            edge_scores[edges] += forward_scores[self.sources[edges]]
            forward_scores[low:high] = np.logaddexp.reduceat(
                edge_scores[edges], self.firsts[low:high] - edges.start
            )
        edge_scores -= np.repeat(forward_scores[:-1], in_degrees)
        self.ladder = sizes_to_offsets(
            np.rint(np.exp(edge_scores) * 2**_PROBABILITY_BITS).astype(np.int64)
        )
        self.heights = np.diff(self.ladder[self.firsts])

    def sample(
        self,
        chunk_idx: np.ndarray,
        ends: np.ndarray,
        chunk_seeds: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Backward-sample a path for each chunk occurrence, writing each piece to `ids` at its starting byte offset."""
        nodes = self.last_nodes[chunk_idx]
        while len(nodes):
            draws = (
                mix64(chunk_seeds + ends.view(np.uint64) * GOLDEN_RATIO_64) >> 32
            ).view(np.int64)
            edges = self.firsts[nodes]
            targets = self.ladder[edges] + (draws * self.heights[nodes] >> 32)
            pending = np.flatnonzero(self.ladder[edges + 1] <= targets)
            while len(pending):
                edges[pending] += 1
                pending = pending[self.ladder[edges[pending] + 1] <= targets[pending]]
            pieces = self.pieces[edges]
            nodes = self.sources[edges]
            ends = ends - self.piece_sizes[pieces]
            ids[ends] = pieces
            remaining = np.flatnonzero(nodes >= 0)
            nodes = nodes[remaining]
            ends = ends[remaining]
            chunk_seeds = chunk_seeds[remaining]
