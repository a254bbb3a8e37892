"""Track the sell-through of each listing's clearance pool from incoming orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock, midnight_epoch
from sellby.functions.dates import instant
from sellby.functions.numeric import clamp_non_negative, bigint_lit
from sellby.keys import LISTING_KEY
from sellby.operators.demand import filter_purchases
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import keep_positive
from sellby.operators.running import add_running_totals
from sellby.operators.stock import fefo_window
from sellby.plans.clearance import ClearancePlan
from sellby.plans.stock import has_skewed_skus
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.schemas import BIGINT, schema_of
from sellby.sources.store import StoredTable
from sellby.streaming.buckets import BUCKET_COLUMN, with_bucket
from sellby.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    run_foreach_batch,
    read_stream,
)
from sellby.workspace import materialize, new_scratch_dir

PROGRESS_SCHEMA = schema_of(
    sku=BIGINT,
    org=BIGINT,
    pool_units=BIGINT,
    sold_units=BIGINT,
    remaining_units=BIGINT,
    cleared_batches=BIGINT,
    next_cutoff_epoch=BIGINT,
    bucket=BIGINT,
)
QUEUE_SCHEMA = schema_of(
    sku=BIGINT, org=BIGINT, cutoff_epoch=BIGINT, emptied_at=BIGINT, bucket=BIGINT
)


def build_batch_queue(
    pool: DataFrame, warehouse_dim: DataFrame, is_skewed: bool = True
) -> DataFrame:
    """Map pool batches to their clearance org, with the cumulative unit sales (`emptied_at`) that deplete each one."""
    orgs = warehouse_dim.select("warehouse_id", F.col("map_org").alias("org")).dropna()
    batches = keep_positive(pool, "quantity").join(orgs, "warehouse_id")
    queued_batches = add_running_totals(
        batches, fefo_window(is_skewed), emptied_at=F.col("quantity")
    )
    return queued_batches.select(*LISTING_KEY, "cutoff_epoch", "emptied_at")


def summarize_pool_progress(batches: DataFrame) -> DataFrame:
    """Aggregate queued batches into progress per listing. Each batch must include its listing's `sold_units`."""
    is_depleted = F.col("emptied_at") <= F.col("sold_units")
    pool_units = F.max("emptied_at")
    sold_units = F.max("sold_units")
    return batches.groupBy(LISTING_KEY).agg(
        pool_units.alias("pool_units"),
        sold_units.alias("sold_units"),
        clamp_non_negative(pool_units - sold_units).alias("remaining_units"),
        F.count_if(is_depleted).alias("cleared_batches"),
        F.min(F.when(~is_depleted, F.col("cutoff_epoch"))).alias("next_cutoff_epoch"),
    )


def absorb_totals(
    progress: StoredTable, queues: StoredTable, changed_totals: DataFrame, _batch: int
) -> None:
    """Upsert progress for listings whose sales changed.

    Only their buckets are read, and a bucket is rewritten only if one of its changed listings is in the pool.
    """
    # Spark commits the new state only if the micro-batch is consumed once and in full, which a join may not do.
    totals = materialize(changed_totals)
    batches = queues.read(queues.partitions_of(with_bucket(totals)))
    progress.upsert(
        with_bucket(summarize_pool_progress(join_lookup(batches, totals, LISTING_KEY))),
        LISTING_KEY,
    )


def stream_clearance_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track a run's clearance pool against orders placed since the start of the previous day.

    The streaming state holds one total per listing ordered in that period. Each run date has its own table and state.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    name = f"clearance_progress/{as_of.day()}"
    progress = StoredTable(spark, f"{out_dir}/{name}", PROGRESS_SCHEMA, BUCKET_COLUMN)
    plan = ClearancePlan.of(spark, data_dir, as_of, policy)
    queues = StoredTable(
        spark, new_scratch_dir(spark, "queues"), QUEUE_SCHEMA, BUCKET_COLUMN
    )
    batches = build_batch_queue(
        plan.pool, plan.tables["warehouse_dim"], has_skewed_skus(plan.tables)
    )
    queues.replace((), with_bucket(batches))
    if progress.is_empty:
        progress.replace(
            (),
            with_bucket(
                summarize_pool_progress(
                    queues.read().withColumn("sold_units", bigint_lit(0))
                )
            ),
        )
    start_time = instant(midnight_epoch(as_of.day(-1)))
    orders = filter_purchases(read_stream(spark, data_dir, "order_line", pace)).filter(
        F.col("ordered_at") >= start_time
    )
    totals = orders.groupBy(LISTING_KEY).agg(F.sum("quantity").alias("sold_units"))
    run_foreach_batch(
        totals,
        partial(absorb_totals, progress, queues),
        out_dir,
        name,
        pace,
        output_mode="update",
    )
    return progress.read().drop(BUCKET_COLUMN)
