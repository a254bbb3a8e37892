"""Queries that run each operator with its production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `pages` (page_id,
url) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`. Every query scans its input tables in full.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.llm.decontamination import flag_contamination
from sellby.llm.language_id import fit_language_model, identify_language
from sellby.llm.line_dedup import remove_similar_lines
from sellby.llm.near_dedup import near_duplicate_classes
from sellby.llm.nearest_neighbours import quantize, top_k_neighbours
from sellby.llm.piece_sampling import sample_pieces
from sellby.llm.substring_dedup import PASSAGE_WORDS, remove_repeats
from sellby.llm.token_counts import prefix_token_counts, token_count
from sellby.llm.token_store import write_token_store
from sellby.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from sellby.llm.vocabularies import resolve_tokenizer_path
from sellby.sources.tables import table_path
from sellby.workspace import new_scratch_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
EOS_TOKEN_ID = 2
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_EVERY, NEIGHBOURS = 50, 5
# URL filter rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count bytes in 400-byte repeats and words in repeats of over 50 words, and hash the kept bytes."""
    n_repeated_words = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(
        read(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    counts_df = prefix_token_counts(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_tokens = token_count(F.col("prefix_tokens"))
    return counts_df.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a reproducible subword segmentation of each document and report whether it decodes losslessly."""
    sampled_df = sample_pieces(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return sampled_df.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    return flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = fit_language_model(docs.filter(fold != HELD_OUT_FOLD))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    deduped_df = remove_similar_lines(read(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the representative to keep."""
    classes_df = near_duplicate_classes(read(spark, data_dir, "documents"))
    return classes_df.select("doc_id", "class_id", "class_size", "is_representative")


def token_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read them back and return each one's offset, length and checksum."""
    docs = read(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    store = write_token_store(
        docs, out_dir or new_scratch_dir(spark, "tokens"), tokenizer_path, EOS_TOKEN_ID
    )
    return store.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the rule that matched."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by quantized inner product, excluding self-matches."""
    vectors_df = read(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    return top_k_neighbours(vectors_df, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        language_id,
        line_dedup,
        near_duplicates,
        suffix_array_dedup,
        benchmark_contamination,
        token_counts,
        sampled_pieces,
        token_store,
        nearest_neighbours,
    )
}
