"""Maintain a deduplicated order table with the latest version of each line, upserted from raw batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellby.operators.demand import get_latest_versions
from sellby.operators.lookups import broadcast_if_small
from sellby.operators.rows import select_distinct
from sellby.sources.schemas import BIGINT, SOURCE_SCHEMAS, STRING, schema_of
from sellby.sources.sinks import write_table
from sellby.sources.store import StoredTable
from sellby.workspace import run_in_parallel, materialize

_LINE_COLUMNS = (
    "line_id",
    "order_id",
    "sku",
    "org",
    "order_day",
    "delivery_day",
    "quantity",
    "payment_mode",
    "loaded_at",
)
LINE_SCHEMA = StructType([SOURCE_SCHEMAS["order_line"][name] for name in _LINE_COLUMNS])

# Broadcast up to this many line ids (about 30 MB as a hash table) to avoid shuffling the stored rows.
BROADCAST_LINES = 1_000_000
# Lines are indexed in blocks of 2 ** BLOCK_BITS consecutive ids.
BLOCK_BITS = 12
_INDEX_SCHEMA = schema_of(block=BIGINT, held_in=STRING, whole=STRING)


def order_history(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/order_history", LINE_SCHEMA, "order_day")


def _block_id() -> Column:
    return F.shiftright("line_id", BLOCK_BITS)


def _block_index_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, f"{table.path}/block_index", _INDEX_SCHEMA, "whole")


def update_block_index(table: StoredTable, lines: DataFrame) -> None:
    """Record which partitions contain each id block. Call this before writing `lines`: extra entries are harmless."""
    partition_value = F.col(table.partition_by).cast("string").alias("held_in")
    _block_index_table(table).replace(
        (),
        select_distinct(
            lines,
            _block_id().alias("block"),
            partition_value,
            F.lit("all").alias("whole"),
        ),
    )


def read_matching_partitions(table: StoredTable, lines: DataFrame) -> DataFrame:
    """Return a superset of the stored versions of `lines`, using the block index to prune partitions."""
    if table.is_empty:
        return table.read()
    if not _block_index_table(table).exists:
        update_block_index(table, table.read())
    blocks = broadcast_if_small(
        materialize(lines.groupBy(_block_id().alias("block")).count())
    )
    index_entries = _block_index_table(table).read().join(blocks, "block", "left_semi")
    stored = table.read(
        [row.held_in for row in select_distinct(index_entries, "held_in").collect()]
    )
    if (blocks.agg(F.sum("count")).first()[0] or 0) > BROADCAST_LINES:
        return stored.join(blocks, _block_id() == F.col("block"), "left_semi")
    return stored.join(F.broadcast(lines.select("line_id")), "line_id", "left_semi")


def find_newer_versions(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each line's latest version if it is new or newer than in `stored`, with the previous row in `replaced`."""
    replaced = F.col("replaced")
    stored_versions = stored.select("line_id", F.struct("*").alias("replaced"))
    joined = get_latest_versions(lines).join(stored_versions, "line_id", "left")
    return joined.filter(
        replaced.isNull() | (F.col("loaded_at") > replaced["loaded_at"])
    )


def _upsert_versions(history: StoredTable, lines: DataFrame) -> None:
    """Upsert the newer versions in `lines`. Only partitions that contained an updated line are rewritten."""
    if history.is_empty:
        update_block_index(history, lines)
        history.replace((), get_latest_versions(lines))
        return
    stored = read_matching_partitions(history, lines).select(
        "line_id", "order_day", "loaded_at"
    )
    versions = materialize(find_newer_versions(lines, stored))
    # Collects one row per order day, plus one with a null day for the new lines.
    counts = versions.groupBy("replaced.order_day").count().collect()
    if not counts:
        return
    updates_per_day = {day.isoformat(): count for day, count in counts if day}
    updated_ids = versions.dropna(subset="replaced").select("line_id")
    if sum(updates_per_day.values()) <= BROADCAST_LINES:
        updated_ids = F.broadcast(updated_ids)
    unchanged = history.read(updates_per_day).join(updated_ids, "line_id", "left_anti")
    update_block_index(history, versions)
    history.replace(updates_per_day, unchanged.unionByName(versions.drop("replaced")))


def merge_delivery(batch: DataFrame, out_dir: str, number: int) -> StoredTable:
    """Merge a batch of order lines into the history. Duplicates, replays and batch order do not affect the result.

    Rows with a null quantity, or a delivery day before their order day, are quarantined under the batch `number`.
    """
    spark = batch.sparkSession
    history = order_history(spark, out_dir)
    reason = F.when(F.col("quantity").isNull(), "no_quantity").when(
        F.col("delivery_day") < F.col("order_day"), "delivered_before_ordered"
    )
    rejected = batch.withColumn("reason", reason).dropna(subset="reason")
    run_in_parallel(
        spark,
        partial(
            _upsert_versions,
            history,
            batch.filter(reason.isNull()).select(LINE_SCHEMA.names),
        ),
        partial(write_table, rejected, out_dir, f"order_quarantine/delivery={number}"),
    )
    return history
