"""Training corpus pipeline: language ID, line deduplication, near-duplicate removal, decontamination, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All but the last return the `documents` columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.llm.decontamination import flag_contamination
from sellby.llm.language_id import fit_language_model, identify_language
from sellby.llm.line_dedup import remove_similar_lines
from sellby.llm.near_dedup import drop_near_duplicates
from sellby.llm.piece_sampling import sample_pieces
from sellby.llm.queries import PIECE_MODEL, read
from sellby.llm.scratch import releasing_shuffles
from sellby.llm.texts import WORD_CHARACTER
from sellby.llm.vocabularies import resolve_tokenizer_path
from sellby.workspace import new_scratch_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a model fitted on the labelled documents.

    Drops texts that are null, contain no letters or mix languages evenly. If no document is labelled, all are
    dropped. A missing `lang` is filled in with the prediction.
    """
    identified_df = identify_language(docs, fit_language_model(docs)).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words as a result."""
    deduped_df = remove_similar_lines(docs).filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(WORD_CHARACTER)
    )
    text = F.col("kept_text")
    return deduped_df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*COLUMNS)


def keep_representatives(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return (
        flag_contamination(docs, read(spark, sf_dir, "benchmark"))
        .filter(~F.col("contaminated"))
        .select(*COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with subword sampling and flag whether decoding is lossless. Null texts yield null."""
    return sample_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "lang", "source", "piece_ids", "lossless"
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_representatives),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a new Parquet directory in `out_dir`, which the next stage reads."""
    out_dir = out_dir or new_scratch_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs
