"""Exact byte-level BPE token counts for every prefix of a text, computed with dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Of the tokens that end at a position, exactly one is therefore compatible with
the last token of the preceding prefix, and the count there is that prefix's count plus one. No text is ever encoded.

`prefix_token_counts` computes the counts, and the column functions use them for token lengths and truncation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from sellby.llm.arrays import sizes_to_offsets
from sellby.llm.documents import valid_text
from sellby.llm.tasks import Columns, with_computed_columns
from sellby.llm.texts import (
    ChunkCache,
    before_punctuation_mask,
    byte_mask,
    split_chunks,
    flatten_bytes,
    to_list_array,
    text_blocks,
)

_BLOCK_BYTES = 2 << 20
_WHITESPACE_BYTES = bytes(byte in b" \n\r\t" for byte in range(256))
_VISIBLE_ASCII_BYTES = bytes(32 < byte < 127 for byte in range(256))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onwards, none of which is whitespace.
_ACCENT_LEAD_BYTES = bytes(0xC3 <= byte <= 0xDF for byte in range(256))
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_NO_MERGE_RANK = 1 << 29


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add `prefix_tokens`, whose n-th entry is the number of tokens in the text's first n characters.

    Each entry matches the `tokenizers` library's count for that prefix alone, without added BOS or EOS tokens.
    A special token inside a text counts as one token. Counts can decrease as a prefix grows, when a word is
    completed. A null or empty text yields an empty array, and every row is counted independently.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(Path(tokenizer_path).read_text("utf-8"))
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [counter.value.tables(block["text"])]
            for block in text_blocks(batches, _BLOCK_BYTES)
        )

    return with_computed_columns(
        docs, count_tokens, "prefix_tokens array<int>", text=valid_text(text_col)
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if it is shorter."""
    return F.coalesce(
        F.get(
            prefix_counts,
            F.least(F.lit(n_chars), F.size(prefix_counts)).cast("int") - 1,
        ),
        F.lit(0),
    ).cast("long")


def token_count(prefix_counts: Column) -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(prefix_counts, F.size(prefix_counts))


def max_prefix_length(prefix_counts: Column, max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most `max_tokens` tokens."""
    valid_lengths = F.transform(
        prefix_counts, lambda n_tokens, i: F.when(n_tokens <= max_tokens, i + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def truncate(text: Column, prefix_counts: Column, max_tokens: Column | int) -> Column:
    """Truncate `text` to its longest prefix with at most `max_tokens` tokens."""
    return F.left(text, max_prefix_length(prefix_counts, max_tokens))


class PrefixCounter:
    """Computes prefix token counts for one tokenizer. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        _require_plain_byte_bpe(settings)
        merges = settings["model"]["merges"]
        self._merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._specials = {token["content"] for token in settings["added_tokens"]}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    def tables(self, texts: pa.Array) -> pa.Array:
        """Return each text's prefix counts, splitting at safe token boundaries and counting each distinct chunk once."""
        data, text_offsets = flatten_bytes(texts)
        is_non_space = byte_mask(data, _VISIBLE_ASCII_BYTES)
        is_non_space[1:] |= byte_mask(data[:-1], _ACCENT_LEAD_BYTES)
        chunks, first_chunk_indices = split_chunks(
            data,
            text_offsets,
            is_non_space[:-1] & byte_mask(data[1:], _WHITESPACE_BYTES)
            | before_punctuation_mask(data),
        )
        counts, offsets = self._cache.integers(chunks)
        base_counts = sizes_to_offsets(counts[offsets[1:] - 1])
        base_counts = base_counts[:-1] - np.repeat(
            base_counts[first_chunk_indices[:-1]], np.diff(first_chunk_indices)
        )
        return to_list_array(
            counts + np.repeat(base_counts.astype(np.int32), np.diff(offsets)),
            offsets[first_chunk_indices],
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._solve)

    @cached_property
    def _program(self) -> _MergeProgram:
        return _MergeProgram(self._merges)

    def _solve(self, chunks: list[bytes]) -> tuple[list[int], list[int]]:
        texts = [chunk.decode() for chunk in chunks]
        counts = []
        for text in texts:
            counts += (
                self._program.counts(text)
                if _LATIN_WORD.fullmatch(text)
                else self._chunk_counts(text)
            )
        return counts, list(map(len, texts))

    def _chunk_counts(self, chunk: str) -> list[int]:
        counts, prev_word, prev_base_count, base_count = [], "", 0, 0
        for word, word_counts in self._words(chunk):
            start = len(counts)
            counts += (
                [base_count + count for count in word_counts]
                if base_count
                else word_counts
            )
            # Special tokens, contractions and the end of a whitespace run pre-tokenize differently when truncated.
            if (
                word in self._specials
                or word[0] == "'"
                or prev_word.isspace()
                and word[0].isspace()
            ):
                for i in range(
                    len(word) if word in self._specials else min(2, len(word))
                ):
                    tail = self._words(prev_word + word[: i + 1])
                    counts[start + i] = prev_base_count + sum(
                        tail_counts[-1] for _, tail_counts in tail
                    )
            prev_word, prev_base_count, base_count = (
                word,
                base_count,
                base_count + word_counts[-1],
            )
        return counts

    def _words(self, text: str) -> Iterator[tuple[str, list[int]]]:
        """Pre-tokenize `text` and yield each word or special token with its per-character prefix counts."""
        for part in self._special_pattern.split(text):
            if part in self._specials:
                yield part, [1] * len(part)
            else:
                words = (
                    part[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                )
                yield from ((word, self._program.counts(word)) for word in words)


class _MergeProgram:
    """Dynamic program over BPE merges. Token ids are assigned to the 256 bytes first, then in merge order."""

    def __init__(self, merges: list[tuple[str, str]]):
        # Tokenizer files map printable bytes to themselves, and the remaining bytes to U+0100 onwards, in order.
        printable = {
            symbol: ord(symbol) for symbol in ByteLevel.alphabet() if ord(symbol) < 256
        }
        non_printable = sorted(set(range(256)) - set(printable.values()))
        symbol_to_byte = printable | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        token_to_id = dict(symbol_to_byte)
        self._lefts = list(range(256))
        self._rights = list(range(256))
        self._merged: list[dict[int, int]] = [{} for _ in range(256)]
        for pair in merges:
            left, right = map(token_to_id.get, pair)
            # A merge is unreachable if an earlier merge always crosses the boundary between its two tokens.
            if left is not None and right is not None and self._stay_apart(left, right):
                self._merged[left][right] = token_to_id["".join(pair)] = len(
                    self._merged
                )
                self._merged.append({})
                self._lefts.append(left)
                self._rights.append(right)
        self._tokens = ahocorasick.Automaton()
        translation_table = str.maketrans(symbol_to_byte)
        for token, token_id in token_to_id.items():
            self._tokens.add_word(
                token.translate(translation_table), (token_id, len(token))
            )
        self._tokens.make_automaton()

    def counts(self, word: str) -> list[int]:
        """Return the token count of each character prefix of `word`."""
        counts = [0]
        last_tokens = [0]
        next_pos = 0
        is_valid_pair = self._stay_apart
        for end, (token, size) in self._tokens.iter(word.encode().decode("latin-1")):
            if end == next_pos and (
                size > end or is_valid_pair(last_tokens[-size], token)
            ):
                counts.append(counts[-size] + 1)
                last_tokens.append(token)
                next_pos += 1
        return (
            counts[1:]
            if word.isascii()
            else [counts[end] for end in accumulate(map(len, map(str.encode, word)))]
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that a pair encodes to itself: undo its merges in reverse, looking for an earlier cross-boundary merge."""
        rank_limit = _NO_MERGE_RANK
        while self._merged[left].get(right, _NO_MERGE_RANK) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left]
            else:
                # Rank ties go to the leftmost merge, which here is the one that crosses the boundary.
                rank_limit, right = right + 1, self._lefts[right]
        return False


def _require_plain_byte_bpe(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"[\s.,;:!?]", token["content"])
            for token in settings["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer with plain special tokens and no normalizer"
        )
