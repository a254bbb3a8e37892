"""Synthetic corpora and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_dir

Document = tuple[int | None, str | None]

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "tag",
    "set",
    "node",
    "root",
    "rows",
    "start",
    "size",
    "line",
    "key",
    "count",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "a",
    "İ ǅ ß ﬁ",
    "e\u0301 é 漢字 🙂🙂",
    "\x00\t\r\u00a0\u2028x",
    "▁ a▁▁b",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly substitute, delete or insert words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{seed}y{edit}"] * rng.choice(
            (0, 1, 1)
        )
    return " ".join(words)


def make_edge_case_documents(first_id: int) -> list[Document]:
    """Return documents with edge-case texts, null IDs, two texts sharing an ID, and a duplicate row."""
    duplicate_row = (first_id - 1, generate_text(901, 150))
    same_id_rows = [
        (first_id - 2, generate_text(902, 120)),
        (first_id - 2, generate_text(903, 120)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, generate_text(904, 130)),
        (None, None),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `rows`, adding the `CONFLICTING_COLUMN_NAMES` columns, each set to its own name."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_result_rows(df: DataFrame) -> list[dict]:
    """Collect `df`, asserting that the `CONFLICTING_COLUMN_NAMES` columns are intact and column names are unique."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert len(set(df.columns)) == len(df.columns)
    return rows


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
