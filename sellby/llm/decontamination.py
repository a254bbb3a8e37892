"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.llm.documents import DOC_KEY, join_results, valid_text
from sellby.llm.phrase_index import PhraseIndex, Phrases
from sellby.llm.scratch import Scratch
from sellby.workspace import materialize

WINDOW_WORDS = 10
QUERY_BYTES = 8 << 20
_MATCHES_TYPE = "array<struct<start: int, end: int, item_id: string, exact: boolean>>"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Flag documents that contain any `window`-word n-gram from `benchmark` (`item_id`, `text`).

    A non-empty item shorter than `window` is searched as a single phrase. `slop` allows up to that many extra words
    inside a match, and these also count as matched. Adds the columns:

        n_words, n_hit   the document's word count, and the number of words covered by any match
        item_ids         the distinct ids of the matching items, as sorted strings
        matches          half-open ranges of word positions, each with its item id and an exact-match flag
        contaminated     whether the document has any match

    Null texts have no words. Items with a null id count towards `n_hit` but are omitted from `item_ids`. Items that
    share an id count as one, and duplicate documents get the same result. Pass a prebuilt `index` of these documents
    to avoid building one. The benchmark is broadcast in blocks of about `query_bytes`, with one index scan per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    with Scratch(docs.sparkSession, "contamination") as scratch:
        index = index or PhraseIndex.build(docs, scratch.new_path(), id_col, text_col)
        matches = _search_in_blocks(
            index, benchmark, window, slop, query_bytes, scratch.new_path()
        )
        match = F.struct("start", "end", F.col("name").alias("item_id"), "exact")
        matches_by_doc = matches.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set(match)).alias("matches")
        )
        match_array = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
        results = materialize(
            index.documents()
            .join(matches_by_doc, list(DOC_KEY), "left")
            .select(
                *DOC_KEY,
                "n_words",
                _count_covered_words(match_array).alias("n_hit"),
                F.sort_array(
                    F.array_distinct(F.array_compact(match_array["item_id"]))
                ).alias("item_ids"),
                match_array.alias("matches"),
                (F.size(match_array) > 0).alias("contaminated"),
            )
        )
    return join_results(docs, results, id_col, text_col)


def _search_in_blocks(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int,
    slop: int,
    query_bytes: int,
    path: str,
) -> DataFrame:
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("name"), valid_text("text").alias("text")
    ).distinct()
    n_blocks = (
        1
        + (
            items.agg(F.sum(F.octet_length(F.concat_ws("", "name", "text")))).first()[0]
            or 0
        )
        // query_bytes
    )
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        phrases = spark.sparkContext.broadcast(
            Phrases(*(column.combine_chunks() for column in block.columns), window)
        )
        matches = index.search(phrases, slop)
        matches.write.mode("append").parquet(path)
        phrases.destroy()
    return spark.read.schema(matches.schema).parquet(path)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of the match ranges, which must be sorted by start position."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), max_end.alias("reached")
        )

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reached"], match["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reached"], match["start"]), max_end
        )

    return F.aggregate(
        matches, make_state(F.lit(0), F.lit(0)), add_match, lambda acc: acc["words"]
    )
