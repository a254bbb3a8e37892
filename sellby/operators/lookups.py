"""Lookup joins for skewed data, where one key may hold a large share of the rows (e.g. a best seller's batches)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table with this many keys uses tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `lookup` has at most `max_rows` rows. Otherwise Spark chooses the join strategy."""
    return F.broadcast(lookup) if lookup.offset(max_rows).isEmpty() else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A lookup
    just aggregated by `keys` would skip that shuffle, sending all rows of a key to one task. Null-safe equality
    requires a different partitioning, so the join gets its own stage, which AQE can split. A small lookup is
    still broadcast. As in a regular equi-join, null keys never match.

    Consecutive calls with the same keys would share a stage again, so join their lookups together first.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    renamed_lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(lookup_keys)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in lookup_keys.items()
    ]
    return rows.join(renamed_lookup, join_conditions, how).drop(*lookup_keys.values())
