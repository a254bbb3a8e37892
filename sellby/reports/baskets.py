"""Market basket analysis, for placing a clearance offer next to products that are frequently bought with it.

Co-occurrence counts are exact for orders of any size. Each regular order is collected into a basket and replicated per
target SKU in it. Partners are counted and pruned to the top N within each partition, to avoid shuffling all SKU pairs.
Bulk orders, however many, are pruned first: SKUs in exactly the same bulk orders (their `mask`) are equivalent, so only
a few representatives are kept. Each pruned bulk order is split into regular-sized baskets and counted the same way.

Spark sizes tasks by input bytes, which poorly predict how many pairs the baskets explode into. Lines and pairs are
therefore counted first, so that the number of partitions grows with the data while task size stays stable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import or_zero, total
from sellby.operators.demand import filter_purchases
from sellby.operators.lookups import broadcast_if_small, join_lookup
from sellby.operators.rows import select_distinct, top_n_per_key
from sellby.plans.clearance import ClearancePlan
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs
from sellby.workspace import materialize

BULK_ORDER_LINES = 1_000
# A SKU with more lines than this is salted across tasks, and its partial counts are summed afterwards.
LINES_PER_SHARE = 20_000
# Target average number of lines collected into baskets, or pairs counted, per task.
ROWS_PER_TASK = 1_000_000

_PAIR_KEY = ["sku", "partner_sku"]


def _rename_as_partners(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"sku": "partner_sku", "mask": "partner_mask"})


def _partner_sort_order() -> list[Column]:
    """Return the sort keys for a SKU's partners. The self-pair sorts first, as it covers all of the SKU's orders."""
    return [
        F.col("sku") != F.col("partner_sku"),
        -F.col("shared_orders"),
        F.col("partner_sku"),
    ]


def _repartition_for_rows(df: DataFrame, n_rows: int | None, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into enough partitions to process `n_rows`, with at least one per core."""
    n_partitions = max(
        math.ceil((n_rows or 0) / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def _count_partners(baskets: DataFrame, n_pairs: int | None, top: int) -> DataFrame:
    """Compute partial `shared_orders` counts per SKU pair and salt (`share`) by exploding each `basket`.

    For an unsalted SKU (null `share`), one task has the complete counts and keeps only the top pairs. `n_pairs` is an
    upper bound on the total number of SKUs across all baskets.
    """
    # Salted counts are partial and must not be pruned. Null sort keys make them tie, so all pass the rank filter.
    sort_keys = [F.when(F.col("share").isNull(), key) for key in _partner_sort_order()]
    return (
        _repartition_for_rows(
            baskets.select("sku", "share", "basket"), n_pairs, "sku", "share"
        )
        .sortWithinPartitions("sku")
        .withColumn("partner_sku", F.explode("basket"))
        .groupBy(*_PAIR_KEY, "share")
        .agg(F.count("*").alias("shared_orders"))
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("sku", "share").orderBy(sort_keys))
        )
        .filter(F.col("rank") <= top + 1)
        .select(*_PAIR_KEY, "shared_orders")
    )


def _order_salt(needs_salt: Column) -> Column:
    return F.when(needs_salt, F.pmod(F.xxhash64("order_id"), "shares"))


def _find_bulk_candidates(
    masks: DataFrame, block_counts: DataFrame, target_skus: DataFrame, top: int
) -> DataFrame:
    """Pair each target SKU in a bulk order with itself and with partners that could rank on bulk orders alone.

    Ties go to the lower SKU, so only the lowest SKUs of each mask can rank. `top + 1` are kept because a SKU is not
    its own partner. Candidates are computed for one representative target SKU per mask and reused for the rest.
    """
    order_id = F.explode("mask").alias("order_id")
    lowest_skus = top_n_per_key(masks, ["mask"], top + 1, "sku").select("sku", order_id)
    block = F.pmod(F.xxhash64("sku"), "blocks").alias("block")
    baskets = (
        join_lookup(lowest_skus, block_counts, ["order_id"])
        .groupBy("order_id", block)
        .agg(F.collect_list("sku"))
    )
    target_masks = masks.join(target_skus, "sku", "left_semi")
    representatives = target_masks.groupBy("mask").agg(F.min("sku").alias("sku"))
    sku_orders = representatives.select(
        "sku", F.ceil(F.size("mask") / LINES_PER_SHARE).alias("shares"), order_id
    )
    sku_baskets = join_lookup(
        sku_orders, baskets.toDF("order_id", "block", "basket"), ["order_id"]
    )
    n_pairs = sku_baskets.agg(F.sum(F.size("basket"))).first()[0]
    counts = _count_partners(
        sku_baskets.withColumn("share", _order_salt(F.col("shares") > 1)),
        n_pairs,
        top + 1,
    )
    totals = counts.groupBy(_PAIR_KEY).agg(
        F.sum("shared_orders").alias("shared_orders")
    )
    top_partners = (
        top_n_per_key(totals, ["sku"], top + 2, *_partner_sort_order())
        .join(representatives, "sku")
        .select("mask", "partner_sku")
    )
    self_pairs = target_masks.select("sku", F.col("sku").alias("partner_sku"))
    return (
        join_lookup(target_masks, top_partners, ["mask"])
        .select(_PAIR_KEY)
        .unionByName(self_pairs)
    )


def _summarize_order_sizes(lines: DataFrame, bulk_threshold: int) -> DataFrame:
    """Return the `blocks`, `lines` and `pairs` counts per bulk order, plus one aggregate row for all regular orders."""
    size = F.col("size")
    n_blocks = F.ceil(size / max(bulk_threshold, 1))
    orders = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    grouped_orders = orders.groupBy(
        F.when(n_blocks > 1, F.col("order_id")).alias("order_id"),
        n_blocks.alias("blocks"),
    )
    return grouped_orders.agg(
        F.sum(size).alias("lines"), F.sum(size * size).alias("pairs")
    )


def _count_shared_orders(
    lines: DataFrame, target_skus: DataFrame, top: int, bulk_threshold: int
) -> DataFrame:
    """Count `shared_orders` for each target SKU with itself and with every partner that could rank in its `top`."""
    sizes = materialize(_summarize_order_sizes(lines, bulk_threshold))
    n_lines, n_pairs = sizes.filter(F.col("blocks") == 1).select(
        "lines", "pairs"
    ).first() or (0, 0)
    block_counts = sizes.filter(F.col("blocks") > 1).select("order_id", "blocks")
    has_bulk_orders = not block_counts.isEmpty()
    is_bulk = F.col("blocks").isNotNull() if has_bulk_orders else F.lit(False)
    if has_bulk_orders:
        lines = join_lookup(
            lines, broadcast_if_small(block_counts), ["order_id"], "left"
        )
    n_salt_buckets = F.ceil(F.count("*") / LINES_PER_SHARE).alias("shares")
    sku_stats = lines.groupBy("sku").agg(
        n_salt_buckets, F.bool_or(is_bulk).alias("in_bulk")
    )
    target_stats = broadcast_if_small(
        materialize(sku_stats.join(target_skus, "sku", "left_semi"))
    )
    # Excluding bulk orders removes the skew on order_id, so baskets are aggregated in one step after the shuffle.
    orders = _repartition_for_rows(lines.filter(~is_bulk), n_lines, "order_id").groupBy(
        "order_id"
    )
    baskets = orders.agg(F.collect_set("sku").alias("basket")).withColumn(
        "sku", F.explode("basket")
    )
    salt = _order_salt((F.col("shares") > 1) | F.col("in_bulk"))
    counts = _count_partners(
        baskets.join(target_stats, "sku").withColumn("share", salt), n_pairs, top
    )
    if not has_bulk_orders:
        return counts.groupBy(_PAIR_KEY).agg(
            F.sum("shared_orders").alias("shared_orders")
        )
    masks = materialize(
        lines.filter(is_bulk)
        .groupBy("sku")
        .agg(F.sort_array(F.collect_set("order_id")).alias("mask"))
    )
    shared_bulk_orders = F.array_size(F.array_intersect("mask", "partner_mask"))
    return (
        counts.unionByName(
            _find_bulk_candidates(masks, block_counts, target_stats, top),
            allowMissingColumns=True,
        )
        .groupBy(_PAIR_KEY)
        .agg(total("shared_orders").alias("ordinary_orders"))
        .transform(join_lookup, masks, ["sku"], "left")
        .transform(join_lookup, _rename_as_partners(masks), ["partner_sku"], "left")
        .select(
            *_PAIR_KEY,
            (F.col("ordinary_orders") + or_zero(shared_bulk_orders)).alias(
                "shared_orders"
            ),
        )
    )


def find_top_partners(
    lines: DataFrame,
    target_skus: DataFrame,
    top: int,
    bulk_threshold: int = BULK_ORDER_LINES,
) -> DataFrame:
    """Return the `top` SKUs that share the most orders with each target SKU. A SKU counts once per order."""
    shared_orders = F.col("shared_orders")
    is_other_sku = F.col("sku") != F.col("partner_sku")
    return (
        top_n_per_key(
            _count_shared_orders(lines, target_skus, top, bulk_threshold),
            ["sku"],
            top + 1,
            *_partner_sort_order(),
        )
        .withColumn(
            "confidence",
            shared_orders / F.max(shared_orders).over(Window.partitionBy("sku")),
        )
        .filter(is_other_sku)
        .select(
            "sku",
            (F.col("rank") - 1).alias("partner_rank"),
            "partner_sku",
            shared_orders,
            "confidence",
        )
    )


def bundle_partners(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    top: int = 3,
) -> DataFrame:
    """Return the products most often bought with each SKU in the clearance pool.

    Up to `top` rows per SKU, ranked by `shared_orders` with ties going to the lower SKU. `confidence` is the fraction
    of the SKU's orders that also contain the partner.
    """
    plan = ClearancePlan.of(spark, data, as_of, policy)
    return find_top_partners(
        filter_purchases(plan.tables["order_line"]),
        select_distinct(plan.pool, "sku"),
        top,
    )
