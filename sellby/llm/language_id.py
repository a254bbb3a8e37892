"""Language identification with word-to-n-gram backoff (the HeLI method, Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word backs off to
the mean score of its longest known character n-grams. A text's score is the mean over all its words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.llm import arrays
from sellby.llm.documents import valid_text
from sellby.llm.scratch import Scratch
from sellby.llm.tasks import Columns, map_blocks, with_computed_columns
from sellby.llm.texts import Words, distinct, flatten_bytes, text_blocks
from sellby.operators.lookups import broadcast_if_small

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 5
MAX_FEATURES = 400_000
MIN_SHARE = 1e-6
# Frequency assigned to a feature unseen in a language, as a fraction of the lowest frequency in the model.
_PENALTY = 0.1
# Backoff order: whole words (encoded as size 0), then n-grams from longest to shortest.
_NGRAM_SIZES = (0, *range(MAX_NGRAM_SIZE, 0, -1))
_BLOCK_BYTES = 2 << 20
_COUNT_BLOCK_BYTES = 16 << 20
_SCORES_PER_BATCH = 1 << 21


class LanguageModel:
    """Log-frequency weights per feature and language, relative to a language in which the feature is unseen.

    Built from a table with the columns `lang`, `feature` and `share`, which is exposed as `table` for persistence.
    """

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("feature", "ascending"), ("lang", "ascending")])
        self.languages = pc.unique(table["lang"]).sort()
        features = self.table["feature"].to_numpy()
        shares = self.table["share"].to_numpy()
        is_run_start = arrays.run_start_mask(features)
        self._features = pd.Index(features[is_run_start])
        self._firsts = np.flatnonzero(is_run_start)
        self._sizes = arrays.run_sizes(is_run_start)
        self._language = pc.index_in(self.table["lang"], self.languages).to_numpy()
        self._gain = np.log(shares / (shares.min(initial=1) * _PENALTY))

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its confidence, the softmax of the mean word scores."""
        if not len(self.languages):
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _words(texts)
        vocabulary, word_ids = distinct(words.strings())
        scores = np.zeros((len(self.languages), len(vocabulary)))
        for chunk in arrays.bounded_slices(
            np.diff(flatten_bytes(vocabulary)[1]) * len(scores), _SCORES_PER_BATCH
        ):
            scores[:, chunk] = self._word_scores(vocabulary[chunk])
        means = np.stack(
            [arrays.run_sums(row[word_ids], words.offsets) for row in scores]
        ) / np.maximum(words.counts, 1)
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return (
            pc.if_else(
                has_letters, self.languages.take(means.argmax(axis=0)), UNDETERMINED
            ),
            confidence * has_letters,
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        padded_words = _PaddedWords(vocabulary)
        unscored_ids = np.arange(len(vocabulary))
        scores = np.zeros(len(self.languages) * len(vocabulary))
        for size in _NGRAM_SIZES:
            word_ids, features = padded_words.features(unscored_ids, size)
            feature_ids = self._features.get_indexer(features)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_ids, minlength=len(vocabulary))
            entries = arrays.concat_ranges(
                self._firsts[feature_ids], self._sizes[feature_ids]
            )
            word_ids = np.repeat(word_ids, self._sizes[feature_ids])
            np.add.at(
                scores,
                self._language[entries] * len(vocabulary) + word_ids,
                self._gain[entries] / match_counts[word_ids],
            )
            unscored_ids = unscored_ids[match_counts[unscored_ids] == 0]
        return scores.reshape(len(self.languages), -1)


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_features: int = MAX_FEATURES,
    min_share: float = MIN_SHARE,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all labelled documents. Null texts are ignored.

    The model is broadcast, so it keeps only the top `max_features` features by relative frequency within their
    language and n-gram size, and none below `min_share`. Rarer words are handled by the n-gram backoff.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), valid_text(text_col).alias("text")
    )
    partial_counts = map_blocks(
        labelled.dropna(subset="lang"), _count_words, "lang string, word binary, n long"
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    features = map_blocks(
        word_counts, _count_features, "lang string, size int, feature long, n long"
    )
    with Scratch(docs.sparkSession, "languages") as scratch:
        counts = scratch.table(
            features.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))
        )
        totals = broadcast_if_small(
            counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
        )
        shares = counts.join(totals, ["lang", "size"]).select(
            "lang", "feature", F.expr("n / total AS share")
        )
        ranked = shares.filter(F.col("share") >= min_share).orderBy(
            F.desc("share"), "feature", "lang"
        )
        return LanguageModel(ranked.limit(max_features).toArrow())


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and a confidence `score` between 0 and 1.

    The score is near 1 for a text in one known language and near 1/2 for an even mix of two. Null texts and texts
    without letters get `und` with score 0, as do all texts if the model is empty. Ties are broken by ascending
    language label.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            broadcast_model.value.predict(block["text"])
            for block in text_blocks(batches, _BLOCK_BYTES)
        )

    return with_computed_columns(
        docs, predict, "lang_pred string, score double", text=valid_text(text_col)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for chunk in text_blocks([rows], _COUNT_BLOCK_BYTES):
                words = [
                    _words(block["text"]).strings()
                    for block in text_blocks([chunk], _BLOCK_BYTES)
                ]
                unique_words, counts = pc.value_counts(
                    pa.chunked_array(words)
                ).flatten()
                yield pa.repeat(language, len(unique_words)), unique_words, counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in text_blocks(batches, _BLOCK_BYTES, "word"):
        for language, rows in _group_by_language(block):
            padded_words = _PaddedWords(rows["word"])
            counts = rows["n"].to_numpy()
            for size in _NGRAM_SIZES:
                word_ids, features = padded_words.features(np.arange(len(rows)), size)
                feature_ids, unique_features = pd.factorize(features)
                totals = np.bincount(feature_ids, counts[word_ids]).astype(np.int64)
                yield pa.repeat(language, len(unique_features)), np.full(
                    len(unique_features), size
                ), unique_features, totals


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (language, batch.filter(pc.equal(batch["lang"], language)))
        for language in pc.unique(batch["lang"])
    )


class _PaddedWords:
    """Words padded with a space on each side so that n-grams capture word boundaries."""

    def __init__(self, words: pa.Array):
        empty = pa.scalar("", words.type)
        space = pa.scalar(" ", words.type)
        self._data, self._bounds = flatten_bytes(
            pc.binary_join_element_wise(empty, words, empty, space)
        )
        self._characters = np.append(
            np.flatnonzero(self._data & 0xC0 != 0x80), len(self._data)
        )
        self._firsts = np.searchsorted(self._characters, self._bounds)

    def features(
        self, word_ids: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each n-gram of length `size` in the given words (0 means whole words)."""
        if size:
            counts = np.maximum(
                self._firsts[word_ids + 1] - self._firsts[word_ids] - size + 1, 0
            )
            positions = arrays.concat_ranges(self._firsts[word_ids], counts)
            word_ids = np.repeat(word_ids, counts)
            starts = self._characters[positions]
            ends = self._characters[positions + size]
        else:
            starts = self._bounds[word_ids]
            ends = self._bounds[word_ids + 1]
        return word_ids, arrays.hash_spans(self._data, starts, ends, size).view(
            np.int64
        )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _letter_byte_mask)


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter or combining mark. `data` must be valid UTF-8."""
    is_letter = (data | 0x20) - ord("a") < 26
    non_ascii_indices = np.flatnonzero(data > 0x7F)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_letter[non_ascii_indices] = _letter_lookup_table()[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return is_letter


@cache
def _letter_lookup_table() -> np.ndarray:
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    characters = (
        np.arange(len(is_letter), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    for run in regex.finditer(r"[\p{L}\p{M}]+", characters):
        is_letter[run.start() : run.end()] = True
    return is_letter
