"""Document keys for joining operator results back to their input rows.

Ids are integers that may be null or duplicated, so the join key is the id plus a hash of the text. Rows with the
same key get the same result. Documents are ordered by id, nulls last, and then by that hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.llm.tasks import flatten_struct, temp_column_name
from sellby.operators.lookups import join_lookup

DOC_KEY = ("id", "tag")
MAX_ID = 2**63 - 1


def valid_text(text_col: str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the two non-null columns that form the document key."""
    doc_id = F.col(id_col).cast("long")
    text = F.col(text_col)
    return {
        "id": F.coalesce(doc_id, F.lit(MAX_ID)),
        "tag": F.xxhash64(doc_id.isNull(), text.isNull(), text),
    }


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the document key and `text` columns."""
    key_cols = (
        column.alias(name) for name, column in key_columns(id_col, text_col).items()
    )
    return docs.select(*key_cols, valid_text(text_col).alias("text"))


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left-join `results`, which must have at most one row per key, to `docs`. Unmatched documents get nulls."""
    aliases = {name: temp_column_name() for name in DOC_KEY}
    struct_col = temp_column_name()
    fields = [name for name in results.columns if name not in DOC_KEY]
    keyed = docs.withColumns(
        {
            aliases[name]: column
            for name, column in key_columns(id_col, text_col).items()
        }
    )
    lookup = results.select(
        *(F.col(name).alias(aliases[name]) for name in DOC_KEY),
        F.struct(*fields).alias(struct_col),
    )
    return flatten_struct(
        join_lookup(keyed, lookup, list(aliases.values()), "left").drop(
            *aliases.values()
        ),
        struct_col,
        fields,
    )
