"""Approximate reports. Each task shuffles one bounded-size sketch per group, regardless of input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_before
from sellby.operators.demand import filter_order_window
from sellby.sources.sinks import write_table
from sellby.sources.tables import Inputs, Tables, read_table
from sellby.workspace import new_scratch_dir

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14
# Quantile rank error is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1_000
# Top-k count error is at most 2/10000 of the org's row count.
TRACKED_SKUS = 10_000


def build_daily_reach_sketches(order_lines: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of distinct orders and SKUs per org, department and day."""
    return order_lines.groupBy("org", "department", "order_day").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("order_id", REACH_PRECISION).alias("orders"),
        F.hll_sketch_agg("sku", REACH_PRECISION).alias("skus"),
    )


def compute_trailing_reach(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts by merging daily sketches over a trailing `days` window, without rescanning orders."""
    window = (
        Window.partitionBy("org", "department")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "org",
        "department",
        "order_day",
        F.sum("row_count").over(window).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders").over(window)).alias(
            "approx_orders"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("skus").over(window)).alias(
            "approx_skus"
        ),
    )


def approx_order_reach(
    spark: SparkSession, data: Inputs, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct orders and SKUs over a trailing window.

    Returns one row per org, department and order day, covering the `days` days ending on that day. `row_count` is exact
    and the estimates have a standard error under 1%. The sketches in `reach_sketches` can be merged for any period.
    """
    sketches = build_daily_reach_sketches(
        filter_order_window(read_table(spark, data, "order_line"))
    )
    stored_sketches = write_table(
        sketches, out_dir or new_scratch_dir(spark, "reports"), "reach_sketches"
    )
    return compute_trailing_reach(stored_sketches, days)


def approx_days_left_quantiles(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Estimate quantiles of days left to ship for batch records with an expiry date, per warehouse and storage class.

    `p10`, `p50` and `p90` are fractional days, negative past the cutoff. Each has a rank error of at most 0.1%.
    """
    stock_batch, product = Tables.of(spark, data).open("stock_batch", "product")
    outbound_limits = product.select("sku", "storage_class", "outbound_days").dropna(
        subset="outbound_days"
    )
    days_left = (
        days_before(F.col("expire_epoch"), F.col("outbound_days")) - as_of.epoch
    ) / SECONDS_PER_DAY
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        days_left, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        stock_batch.filter(F.col("expire_epoch") != 0)
        .join(outbound_limits, "sku")
        .groupBy("warehouse_id", "storage_class")
        .agg(
            F.count("*").alias("batch_rows"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_best_sellers(
    spark: SparkSession, data: Inputs, min_share: float = 0.004
) -> DataFrame:
    """Find SKUs with an estimated `min_share` or more of their org's order lines. Markdowns cost most on these.

    `approx_rows` is the SKU's estimated count of paid order lines, and `org_rows` is the org's exact count.
    """
    top_k = math.ceil(2 / min_share)
    frequent_skus = F.call_function(
        "approx_top_k", F.col("sku"), F.lit(top_k), F.lit(max(TRACKED_SKUS, top_k))
    )
    return (
        filter_order_window(read_table(spark, data, "order_line"))
        .groupBy("org")
        .agg(F.count("*").alias("org_rows"), frequent_skus.alias("frequent"))
        .select("org", F.inline("frequent").alias("sku", "approx_rows"), "org_rows")
        .filter(F.col("approx_rows") >= F.col("org_rows") * min_share)
    )
