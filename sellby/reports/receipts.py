"""Report on the sold, wasted and remaining units of past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_before, instant
from sellby.operators.demand import get_latest_versions, filter_purchases
from sellby.operators.depletion import allocate_orders_fefo
from sellby.operators.rows import keep_positive
from sellby.sources.tables import Inputs, Tables


def get_received_goods(
    inbound_item: DataFrame,
    product: DataFrame,
    warehouse_dim: DataFrame,
    as_of: RunClock,
) -> DataFrame:
    """Return receipt lines up to `as_of` with a positive quantity and a known org, adding the shipping cutoff if any."""
    warehouse_orgs = warehouse_dim.select("warehouse_id", "org").dropna()
    expire_epoch = F.col("expire_epoch")
    return (
        keep_positive(inbound_item, "quantity")
        .filter(F.col("received_epoch") <= as_of.epoch)
        .join(warehouse_orgs, "warehouse_id")
        .join(product.select("sku", "outbound_days"), "sku", "left")
        .withColumn(
            "cutoff_epoch",
            F.when(
                expire_epoch != 0, days_before(expire_epoch, F.col("outbound_days"))
            ),
        )
    )


def receipt_waste_replay(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Replay all receipts and orders chronologically to compute each delivery's sold, wasted and remaining units.

    Returns one row per receipt line. Each listing starts with no stock, and the latest version of each paid order line
    is allocated to on-hand receipts, earliest cutoff first (FEFO). Unfilled orders are lost sales. Unsold units count
    as `left_units` until the receipt's cutoff and as `waste_units` from then on. A null `cutoff_epoch` means no cutoff.
    """
    *sources, lines = Tables.of(spark, data).open(
        "inbound_item", "product", "warehouse_dim", "order_line"
    )
    orders = filter_purchases(get_latest_versions(lines)).filter(
        F.col("ordered_at") <= instant(as_of.epoch)
    )
    unsold_units = F.col("quantity") - F.col("sold_units")
    waste_units = F.when(F.col("cutoff_epoch") <= as_of.epoch, unsold_units).otherwise(
        0
    )
    return allocate_orders_fefo(get_received_goods(*sources, as_of), orders).select(
        "rec_id",
        "sku",
        "warehouse_id",
        "org",
        "cutoff_epoch",
        "quantity",
        "sold_units",
        waste_units.alias("waste_units"),
        (unsold_units - waste_units).alias("left_units"),
        "last_sold_at",
    )
