"""Generic helpers for filtering, deduplicating and replicating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_TASK = 100_000


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def keep_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of `columns` is zero, negative or null."""
    return df.filter(all_of(F.col(column) > 0 for column in columns))


def select_distinct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and deduplicate the result, treating nulls as equal."""
    return df.select(*columns).distinct()


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per key, with their `rank`.

    Spark applies the rank limit in each task before the shuffle, so even a skewed key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("rank", rank).filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], *version_columns: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on `version_columns`."""
    return top_n_per_key(df, keys, 1, *map(F.desc, version_columns)).drop("rank")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores before a row fan-out, since Spark sizes tasks by input size only."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repeat_rows(
    df: DataFrame, count_column: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Explode each row into `count_column` copies and drop that column. Large counts are split across tasks."""
    copies = F.col(count_column)
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(per_task)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(copies - F.col("_done"), F.lit(per_task))
    )
    return (
        repartition_across_cores(chunks)
        .withColumn("_copy", F.explode(copy_indices))
        .drop(count_column, "_done", "_copy")
    )
