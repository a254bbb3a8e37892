"""Store a corpus as a single stream of token ids, compressed as Re-Pair grammars that support random access.

A store is a directory with two Parquet tables, so it uses Spark's commit protocol and works on any file system.

`shards` has one row per shard: consecutive whole documents compressed with their own grammar (see `Grammar`):

    part, offset, n_tokens     the partition id, the shard's token offset in that partition, and its token count
    doc_ids, doc_tokens        the document ids in order, and the token count of each
    terminals                  the first nonterminal symbol
    rules, lengths, sequence   one byte for the integer width, then the byte planes, least significant first

`parts` has each partition's `base`, its global token offset. It is written last, so it marks the store as complete.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellby.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges
from sellby.llm.documents import valid_text
from sellby.llm.grammar import Grammar
from sellby.llm.scratch import LARGE_ROW_PARQUET_OPTIONS, releasing_shuffles
from sellby.llm.tasks import Columns, map_blocks
from sellby.llm.texts import (
    ChunkCache,
    before_punctuation_mask,
    to_binary_array,
    split_chunks,
    flatten_bytes,
    to_list_array,
    text_blocks,
)
from sellby.operators.lookups import broadcast_if_small

SHARD_TOKENS = 1 << 18
_BLOCK_BYTES = 4 << 20
_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    "terminals int, rules binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, base long"
_ENCODE_BATCH_SIZE = 256
# Pre-tokenizer pattern that separates contractions, letters, digits and punctuation, and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize all texts, append `end_id` to each, and write them to a new directory in ascending document id order.

    A null text is treated as empty and encodes to just `end_id`. Rows are not deduplicated. Null ids sort last, and
    ties are broken by a hash of the text. A shard holds up to `shard_tokens` tokens, or a single longer document.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for block in text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder.value.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for rows in bounded_slices(sizes := np.diff(offsets), shard_tokens):
                shard = ids[offsets[rows.start] : offsets[rows.stop]]
                grammar = Grammar.compress(shard)
                metadata = (
                    block["part"][0].as_py(),
                    tokens_written,
                    len(shard),
                    block["doc_id"][rows].to_pylist(),
                    sizes[rows],
                )
                packed_arrays = map(
                    _pack_ints,
                    (grammar.rules.ravel(), grammar.lengths, grammar.sequence),
                )
                yield [
                    [value] for value in (*metadata, grammar.terminals, *packed_arrays)
                ]
                tokens_written += len(shard)

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), valid_text(text_col).alias("text")
    )
    sorted_texts = texts.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    ).withColumn("part", F.spark_partition_id())
    with releasing_shuffles(spark):
        map_blocks(sorted_texts, build_shards, _SHARD_SCHEMA).write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        ).parquet(f"{path}/shards", compression="zstd")

    # Only one row per partition is collected to the driver.
    totals = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .toArrow()
    )
    parts, sizes = totals.sort_by("part").columns
    base_offsets = pa.table(
        {"part": parts, "base": sizes_to_offsets(sizes.to_numpy())[:-1]}
    )
    spark.createDataFrame(base_offsets, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reads a directory written by `write_token_store`."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._parts = broadcast_if_small(
            spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return the `doc_id`, `start` (global token offset), `n_tokens` and `ids` of every document.

        If `packed` is true, `ids` is a binary value of little-endian 32-bit integers instead of an array.
        """

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, grammar in _read_grammars(batches):
                ids = grammar.extract(0, len(grammar))
                offsets = sizes_to_offsets(shard["doc_tokens"])
                ids_per_doc = (
                    to_binary_array(ids.astype("<u4"), offsets)
                    if packed
                    else to_list_array(ids, offsets)
                )
                yield shard["doc_ids"], shard["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids_per_doc

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return map_blocks(self._placed(self._shards), decompress, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in `start:stop` as one (`start`, `ids`) row per shard. Only that range is decoded."""

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, grammar in _read_grammars(batches):
                yield [max(start, shard["start"])], [
                    grammar.extract(start - shard["start"], stop - shard["start"])
                ]

        base, shard_start = F.col("base"), F.col("start")
        part_bounds = (
            F.coalesce(F.max(F.when(base <= position, F.col("part"))), F.lit(0))
            for position in (start, stop - 1)
        )
        candidate_shards = self._placed(
            self._shards.filter(
                F.col("part").between(*self._parts.agg(*part_bounds).first())
            )
        )
        overlaps = F.greatest(shard_start, F.lit(start)) < F.least(
            shard_start + F.col("n_tokens"), F.lit(stop)
        )
        return map_blocks(
            candidate_shards.filter(overlaps), decompress, "start long, ids array<int>"
        )

    def _placed(self, shards: DataFrame) -> DataFrame:
        return shards.join(self._parts, "part").withColumn(
            "start", F.col("base") + F.col("offset")
        )


class Encoder:
    """Encodes texts to the same token ids as the `tokenizers` library, without adding special tokens.

    If the tokenizer lowercases words and encodes them independently, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_words = _supports_per_word_encoding(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            ids, sizes = self._encode_apart(texts.to_pylist())
            return ids, sizes_to_offsets(sizes)
        data, text_offsets = flatten_bytes(texts)
        data = np.frombuffer(bytearray(data).replace(b"\n", b" "), np.uint8)
        is_space = data == ord(" ")
        # Lowercase initials to save cache entries, unless a combining accent may follow and compose differently.
        data[1:-1][
            is_space[:-2] & (data[1:-1] - ord("A") < 26) & (data[2:] < 0x80)
        ] += ord("a") - ord("A")
        chunks, first_chunk_indices = split_chunks(
            data, text_offsets, is_space[1:] | before_punctuation_mask(data)
        )
        ids, offsets = self._cache.integers(chunks)
        return ids, offsets[first_chunk_indices]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_words)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        word_end_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _encode_words(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = np.array([chunk.lstrip(b" ").decode() for chunk in chunks], object)
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        batches = np.array_split(words[is_alpha], len(words) // _ENCODE_BATCH_SIZE + 1)
        ids, sizes = map(
            np.concatenate,
            zip(
                self._encode_apart(words[~is_alpha]), *map(self._encode_joined, batches)
            ),
        )
        inverse_order = np.argsort(np.argsort(is_alpha, kind="stable"))
        return (
            ids[
                concat_ranges(
                    sizes_to_offsets(sizes)[inverse_order], sizes[inverse_order]
                )
            ],
            sizes[inverse_order],
        )

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one text for speed, falling back to one at a time if end-of-word tokens do not delimit them."""
        ids, _ = self._encode_apart([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately, and return the concatenated token ids and the token count per text."""
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


def _supports_per_word_encoding(settings: dict) -> bool:
    """Return whether splitting at whitespace, and between words and punctuation, is known to preserve token ids."""
    normalizer = settings["normalizer"] or {"normalizers": []}
    pre_tokenizer = settings["pre_tokenizer"] or {}
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    word_split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    normalizer_steps = normalizer.get("normalizers", [normalizer])
    special_tokens = settings["added_tokens"]
    return (
        all(step in supported_normalizers for step in normalizer_steps)
        and {"type": "Lowercase"} in normalizer_steps
        and first_step == word_split_step
        and bool(settings["model"].get("end_of_word_suffix"))
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            token["single_word"] or re.search(r"^\w|[\s.,;:!?]", token["content"])
            for token in special_tokens
        )
    )


def _read_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            rules, lengths, sequence = (
                _unpack_ints(shard[name]) for name in ("rules", "lengths", "sequence")
            )
            yield shard, Grammar(
                shard["terminals"], rules.reshape(-1, 2), lengths, sequence
            )


def _pack_ints(numbers: np.ndarray) -> bytes:
    width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    return (
        bytes([width])
        + numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T.tobytes()
    )


def _unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))
