from __future__ import annotations

import math
import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from sellby.llm import queries
from sellby.llm.language_id import fit_language_model, identify_language
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    collect_result_rows,
    read_sample_rows,
)
from tests.support import make_df, sample_dir, values

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "The weather is fine, and the children are walking through the woods."),
    ("en", "What is the thing in the water?"),
    (
        "de",
        "Das Wetter ist schön, und die Kinder gehen durch die Wälder in die Schule.",
    ),
    ("el", "Ο καιρός είναι καλός"),
    (None, "unlabelled words teach nothing"),
    ("de", None),
]


def features(word: str, ngram_size: int) -> list[str]:
    return (
        [f" {word} "[i : i + ngram_size] for i in range(len(word) + 3 - ngram_size)]
        if ngram_size
        else [word]
    )


def brute_force_language_id(text: str) -> tuple[str, float]:
    ngram_sizes = (0, 5, 4, 3, 2, 1)
    languages = ("de", "el", "en")
    feature_probs = {}
    for language in languages:
        training_text = " ".join(
            sample or "" for label, sample in TRAINING_ROWS if label == language
        )
        for size in ngram_sizes:
            counts = Counter(
                f
                for word in regex.findall(r"\p{L}+", training_text.lower())
                for f in features(word, size)
            )
            feature_probs |= {
                (language, size, feature): count / counts.total()
                for feature, count in counts.items()
            }
    floor_prob = min(feature_probs.values()) / 10
    known_features = {key[1:] for key in feature_probs}

    def score_word(language: str, word: str) -> float:
        for size in ngram_sizes:
            if matched := [
                feature
                for feature in features(word, size)
                if (size, feature) in known_features
            ]:
                return fmean(
                    math.log(feature_probs.get((language, size, feature), floor_prob))
                    for feature in matched
                )
        return math.log(floor_prob)

    words = regex.findall(r"\p{L}+", text.lower())
    likelihoods = {
        language: math.exp(fmean(score_word(language, word) for word in words))
        for language in languages
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.fixture(scope="module")
def model(spread_spark):
    return fit_language_model(make_df(spread_spark, LABELLED_SCHEMA, TRAINING_ROWS))


def test_scores_back_off_from_words_to_shorter_ngrams(spark, model):
    texts = [
        "THE",
        "in",
        "walked thorough",
        "Schönheit",
        "öl",
        "καλά",
        "die the 漢",
        "漢字",
        "das Wetter, the weather",
    ]
    actual = collect_result_rows(
        identify_language(documents(spark, list(enumerate(texts))), model)
    )
    for row in actual:
        language, score = brute_force_language_id(row["text"])
        assert (row["lang_pred"], row["score"]) == (language, pytest.approx(score))
    assert {row["text"]: row["lang_pred"] for row in actual}.items() >= {
        "öl": "de",
        "καλά": "el",
        "THE": "en",
    }.items()


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rows = [
        (1, "the " * 300_000 + "die " * 600_000),
        (2, "12 + 3 \u0301"),
        *make_edge_case_documents(100),
    ]
    actual = collect_result_rows(
        identify_language(
            documents(spark, rows).withColumn("score", F.lit("old")), model
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        has_letters = bool(regex.search(r"\p{L}", row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letters == (0 < row["score"] <= 1)
    assert [row["lang_pred"] for row in actual if row["doc_id"] == 1] == ["de"]


def test_model_respects_max_features_and_may_be_empty(spark):
    assert (
        len(
            fit_language_model(
                make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_features=20
            ).table
        )
        == 20
    )
    empty_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[-2:])
    )
    assert values(
        identify_language(documents(spark, [(1, "the")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, tmp_path):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    held_out_ids = [
        doc_id
        for doc_id in sorted(true_labels)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs = queries.read(spark, sample_dir("sf0.01"), "documents")
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")
    actual = values(queries.language_id(spark, str(tmp_path)))
    assert [
        doc_id for doc_id, is_held_out, _, _ in actual if is_held_out
    ] == held_out_ids
    assert "hidden" not in {language for _, _, language, _ in actual}
    assert (
        fmean(
            language == true_labels[doc_id]
            for doc_id, is_held_out, language, _ in actual
            if is_held_out
        )
        > 0.97
    )
