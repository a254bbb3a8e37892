"""Maintain each listing's current availability from the snapshot stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_HOUR
from sellby.keys import LISTING_KEY
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct
from sellby.sources.schemas import BIGINT, BOOLEAN, TIMESTAMP, schema_of
from sellby.sources.store import StoredTable
from sellby.streaming.buckets import BUCKET_COLUMN, with_bucket
from sellby.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    run_foreach_batch,
    read_stream,
)
from sellby.workspace import materialize, new_scratch_dir

JOURNAL_SCHEMA = schema_of(
    sku=BIGINT, org=BIGINT, created_at=TIMESTAMP, sold_out=BOOLEAN, bucket=BIGINT
)
STATE_SCHEMA = schema_of(
    sku=BIGINT,
    org=BIGINT,
    sold_out=BOOLEAN,
    last_seen_at=TIMESTAMP,
    last_on_sale_at=TIMESTAMP,
    sold_out_since=TIMESTAMP,
    bucket=BIGINT,
)


def _merge_states(states: DataFrame, *keys: str) -> DataFrame:
    """Merge states from disjoint time ranges, ignoring stockouts after which the listing was back on sale."""
    sold_out_since = F.col("sold_out_since")
    stockout_ended = sold_out_since < F.max("last_on_sale_at").over(
        Window.partitionBy(*keys)
    )
    return (
        states.withColumn(
            "sold_out_since", F.when(stockout_ended, None).otherwise(sold_out_since)
        )
        .groupBy(*keys)
        .agg(
            F.min(sold_out_since).isNotNull().alias("sold_out"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("last_on_sale_at").alias("last_on_sale_at"),
            F.min(sold_out_since).alias("sold_out_since"),
        )
    )


def compute_current_states(
    sightings: DataFrame, previous_states: DataFrame
) -> DataFrame:
    """Compute each listing's current state from its snapshots and previous state.

    A listing is sold out at a timestamp if any snapshot at that time says so. Nearly all snapshots are on sale, and
    only the latest of those is kept. The rest are pre-aggregated by hour to avoid skew from high-volume listings.
    """
    event_time = F.col("created_at")
    sold_out = F.col("sold_out")
    hourly_states = (
        sightings.groupBy(*LISTING_KEY, event_time)
        .agg(F.bool_or(sold_out).alias("sold_out"))
        .groupBy(*LISTING_KEY, F.when(sold_out, event_time).alias("sold_out_since"))
        .agg(
            F.max(event_time).alias("last_seen_at"),
            F.max(F.when(~sold_out, event_time)).alias("last_on_sale_at"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("last_seen_at") / SECONDS_PER_HOUR))
        .transform(_merge_states, *LISTING_KEY, "hour")
    )
    return _merge_states(
        hourly_states.drop("hour").unionByName(previous_states), *LISTING_KEY
    )


def absorb_sightings(
    states: StoredTable, journal: StoredTable, sightings: DataFrame, batch: int
) -> None:
    """Append a micro-batch of snapshots to the journal and update the states in the affected buckets.

    Duplicates and most late snapshots are resolved from the stored state alone. A listing is rebuilt from its journal
    bucket only if a snapshot reports it sold out at its last on-sale timestamp, or on sale during its current stockout.
    """
    if not journal.has_applied(batch):
        journal.replace((), sightings, batch)
    buckets = set() if states.is_empty else states.partitions_of(sightings)
    previous_states = states.read(buckets).drop(BUCKET_COLUMN)
    if buckets:
        event_time = F.col("created_at")
        sold_out = F.col("sold_out")
        on_sale_at, sold_out_since, seen_at = map(
            F.col, ("last_on_sale_at", "sold_out_since", "last_seen_at")
        )
        is_redundant = (event_time < on_sale_at) | (
            ~sold_out & event_time.isin(on_sale_at, sold_out_since, seen_at)
        )
        is_conflict = F.when(sold_out, event_time == on_sale_at).otherwise(
            event_time.between(sold_out_since, seen_at)
        )
        joined_df = join_lookup(
            sightings, previous_states.drop("sold_out"), LISTING_KEY, "left"
        )
        sightings = materialize(joined_df.filter(~is_redundant.eqNullSafe(True)))
        rebuild_keys = select_distinct(
            sightings.filter(is_conflict), *LISTING_KEY, BUCKET_COLUMN
        )
        history = join_lookup(
            journal.read(journal.partitions_of(rebuild_keys)),
            rebuild_keys,
            LISTING_KEY,
            "left_semi",
        )
        sightings = sightings.select(history.columns).unionByName(history)
        previous_states = previous_states.join(rebuild_keys, LISTING_KEY, "left_anti")
    states.replace(
        buckets, with_bucket(compute_current_states(sightings, previous_states))
    )


def stream_availability_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per listing recording whether it is sold out, and since when.

    State is based on event time, not arrival order. If snapshots with the same timestamp conflict, sold out takes
    precedence.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    states = StoredTable(spark, f"{out_dir}/availability", STATE_SCHEMA, BUCKET_COLUMN)
    journal = StoredTable(
        spark, f"{out_dir}/availability_journal", JOURNAL_SCHEMA, BUCKET_COLUMN
    )
    snapshots = read_stream(spark, data_dir, "listing_history", pace).dropna(
        subset="available"
    )
    events = snapshots.select(
        *LISTING_KEY, "created_at", (F.col("available") == 0).alias("sold_out")
    )
    run_foreach_batch(
        with_bucket(events),
        partial(absorb_sightings, states, journal),
        out_dir,
        "availability",
        pace,
    )
    return states.read().drop(BUCKET_COLUMN)
