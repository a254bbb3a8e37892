"""Purchasing reports: deliveries too large to sell before their cutoff, and replenishment limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_before, utc_date
from sellby.functions.numeric import clamp_non_negative, or_zero, total
from sellby.functions.prices import effective_cost
from sellby.keys import LISTING_KEY
from sellby.operators.demand import (
    aggregate_daily_units,
    filter_order_window,
    get_first_order_day,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import keep_positive
from sellby.reports.waste import (
    RUN_RATE_DAYS,
    projected_demand,
    project_batch_waste,
    compute_trailing_units,
)
from sellby.sources.tables import Inputs, Tables


def aggregate_deliveries(
    inbound_item: DataFrame, product: DataFrame, warehouse_dim: DataFrame
) -> DataFrame:
    """Sum `received_units` by listing, UTC `received_date` and `selling_days` (whole days from receipt to cutoff)."""
    expire_epoch = F.col("expire_epoch")
    received_epoch = F.col("received_epoch")
    selling_days = clamp_non_negative(
        F.floor(
            (days_before(expire_epoch, F.col("outbound_days")) - received_epoch)
            / SECONDS_PER_DAY
        )
    )
    return (
        keep_positive(inbound_item, "quantity")
        .filter((expire_epoch != 0) & received_epoch.isNotNull())
        .join(warehouse_dim.select("warehouse_id", "org").dropna(), "warehouse_id")
        .join(
            product.select("sku", "buyer_id", "outbound_days").dropna(
                subset="outbound_days"
            ),
            "sku",
        )
        .groupBy(
            *LISTING_KEY,
            "buyer_id",
            utc_date(received_epoch).alias("received_date"),
            selling_days.alias("selling_days"),
        )
        .agg(F.sum("quantity").alias("received_units"))
    )


def with_trailing_sales_at_receipt(
    deliveries: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Add `units_14d`, the listing's units sold in the two weeks before `received_date`.

    Deliveries and daily sales are unioned into one timeline per listing, so the date range bounds the partition size.
    """
    timeline = deliveries.unionByName(
        daily_sales.withColumnRenamed("order_day", "received_date"),
        allowMissingColumns=True,
    )
    trailing_window = (
        Window.partitionBy(LISTING_KEY)
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-RUN_RATE_DAYS, -1)
    )
    with_trailing_units = timeline.withColumn(
        "units_14d", clamp_non_negative(F.sum("units").over(trailing_window))
    )
    return with_trailing_units.filter(F.col("received_units").isNotNull()).drop("units")


def overbought_receipts(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find past deliveries too large to sell before their cutoff at the sales rate known at receipt.

    Each delivery is evaluated as if it were the listing's only stock, so `excess_units` is a lower bound.
    A delivery with less than two weeks of prior order history cannot be evaluated. It is returned with
    `pace_known` set to false, and with null trailing sales and excess.
    """
    tables = Tables.of(spark, data)
    inbound_item, product, warehouse_dim, product_price, lines = tables.open(
        "inbound_item", "product", "warehouse_dim", "product_price", "order_line"
    )
    receipts = inbound_item.filter(F.col("received_epoch") <= as_of.epoch)
    daily_sales = aggregate_daily_units(filter_order_window(lines, last=as_of.day(-1)))
    history_days = F.datediff("received_date", F.lit(get_first_order_day(lines)))
    has_sales_rate = F.col("pace_known")
    excess_units = F.col("excess_units")
    unit_costs = product_price.select(
        *LISTING_KEY,
        effective_cost(F.col("cost"), F.col("avg_cost")).alias("unit_cost"),
    )
    return (
        with_trailing_sales_at_receipt(
            aggregate_deliveries(receipts, product, warehouse_dim), daily_sales
        )
        .withColumn("pace_known", or_zero(history_days) >= RUN_RATE_DAYS)
        .withColumn("units_14d", F.when(has_sales_rate, F.col("units_14d")))
        .withColumn(
            "excess_units",
            F.col("received_units") - projected_demand(F.col("selling_days")),
        )
        .filter(~has_sales_rate | (excess_units > 0))
        .join(unit_costs, LISTING_KEY, "left")
        .withColumn("excess_cost", excess_units * F.col("unit_cost"))
        .drop("unit_cost")
    )


def replenishment_limits(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compute the maximum units that could arrive today and sell before their cutoff, per listing with stock or sales.

    New units sell before any stock with a later cutoff, delaying its sale. The limit is the minimum unmet demand
    across their own cutoff and every later one: any additional unit would increase the listing's waste.
    """
    tables = Tables.of(spark, data)
    selling_days_by_sku = (
        tables["product"]
        .filter(F.col("check_shelf_life") == 1)
        .select(
            "sku",
            "buyer_id",
            (F.col("shelf_life") - F.col("outbound_days")).alias("selling_days"),
        )
        .transform(keep_positive, "selling_days")
    )
    has_later_cutoff = F.col("days_left") > F.col("selling_days")
    batches = join_lookup(
        project_batch_waste(tables, as_of, "free_so_far", "demand"),
        selling_days_by_sku,
        ["sku"],
    )
    on_hand = batches.groupBy(LISTING_KEY).agg(
        F.sum("sold_units").alias("usable_units"),
        F.sum("waste_units").alias("waste_units"),
        total("sold_units", where=~has_later_cutoff).alias("sold_earlier"),
        (
            F.min(F.when(has_later_cutoff, F.col("demand") - F.col("free_so_far")))
            + F.sum("waste_units")
        ).alias("later_room"),
    )
    usable_units = or_zero("usable_units")
    unmet_demand = F.least(
        projected_demand(F.col("selling_days")) - or_zero("sold_earlier"), "later_room"
    )
    return (
        on_hand.join(
            compute_trailing_units(tables["order_line"], as_of), LISTING_KEY, "full"
        )
        .join(selling_days_by_sku, "sku")
        .withColumn("units_14d", clamp_non_negative("units_14d"))
        .select(
            *LISTING_KEY,
            "buyer_id",
            "selling_days",
            "units_14d",
            usable_units.alias("usable_units"),
            or_zero("waste_units").alias("waste_units"),
            F.try_divide(usable_units * RUN_RATE_DAYS, "units_14d").alias("cover_days"),
            clamp_non_negative(unmet_demand).alias("max_order_units"),
        )
    )
