"""Pre-upload checks on offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import or_zero, total
from sellby.functions.prices import price_floor_priority, promo_price
from sellby.keys import LISTING_KEY
from sellby.operators import offers
from sellby.operators.rows import keep_positive
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.plans.expiry import ExpiryPlan, build_alert_list
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs, Tables


def _get_weighted_offers(tables: Tables, as_of: RunClock, policy: Policy) -> DataFrame:
    """Return the day's clearance offers, with each limit multiplied by the row's duplicate count (`copies`)."""
    recommendations = AggregatedClearancePlan(tables, as_of, policy.clearance).offered
    calendar = offers.promotion_calendar(
        recommendations, as_of.run_date, policy.offers, "copies"
    )
    return calendar.withColumn(
        "limit_quantity", F.col("limit_quantity") * F.col("copies")
    )


def weekly_offer_plan(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    days: int = 7,
) -> DataFrame:
    """Schedule today's recommendations into slots for each upcoming day, accounting for each org's closed days.

    Returns one row per date, org and slot, with the offer count, SKU count and total quantity limit.
    """
    recommendations = AggregatedClearancePlan.of(spark, data, as_of, policy).offered
    dates = [as_of.shifted(offset).run_date for offset in range(days)]
    slots = offers.expand_slots(recommendations, policy.offers.slots, dates)
    return slots.groupBy("offer_date", "org", "slot", "start_time", "end_time").agg(
        F.sum("copies").alias("offers"),
        F.count_distinct("sku").alias("skus"),
        F.sum(F.col("limit_quantity") * F.col("copies")).alias("units"),
    )


def consolidated_offers(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the promotion calendar, merging conflicting batch offers into one offer per listing and slot.

    Each batch is counted once, even if it matches multiple plans or costs. The highest discount is kept, since the most
    urgent batch ships first, and the batches' quantity limits are summed.
    """
    agg_funcs = {
        "discount_percentage": F.max,
        "price_priority": F.max,
        "limit_quantity": F.sum,
        "expire_epoch": F.count,
    }
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    batches = plan.batch_markdowns(
        "org", "qty_to_clear", "base_price", "floor_price", "storage_type"
    )
    priority_columns = price_floor_priority(
        promo_price(F.col("base_price"), F.col("discount")), F.col("floor_price")
    )
    calendar = offers.promotion_calendar(
        batches.withColumns(priority_columns),
        as_of.run_date,
        policy.offers,
        "expire_epoch",
    )
    merged = calendar.groupBy(
        [column for column in calendar.columns if column not in agg_funcs]
    ).agg(*(agg_func(column).alias(column) for column, agg_func in agg_funcs.items()))
    return merged.select(calendar.columns).withColumnRenamed(
        "expire_epoch", "merged_offers"
    )


def check_commitments(
    clearance_offers: DataFrame,
    expiry_offers: DataFrame,
    inventory: DataFrame,
    warehouse_dim: DataFrame,
) -> DataFrame:
    """Summarize both uploads' units and discounts per listing, and check the units against the org's sellable stock."""
    is_clearance = F.col("is_clearance")
    offer_totals = (
        clearance_offers.withColumn("is_clearance", F.lit(True))
        .unionByName(
            expiry_offers.withColumn("is_clearance", F.lit(False)),
            allowMissingColumns=True,
        )
        .groupBy(F.col("sales_org_id").alias("org"), F.col("product_id").alias("sku"))
        .agg(
            total("limit_quantity", where=is_clearance).alias("clearance_units"),
            total("limit_quantity", where=~is_clearance).alias("expiry_units"),
            F.min("discount_percentage").alias("low_discount"),
            F.max("discount_percentage").alias("high_discount"),
            (F.bool_or(is_clearance) & F.bool_or(~is_clearance)).alias("in_both"),
        )
    )
    available_stock = (
        keep_positive(inventory, "available_qty")
        .join(warehouse_dim.select("warehouse_id", "org"), "warehouse_id")
        .groupBy(LISTING_KEY)
        .agg(F.sum("available_qty").alias("available_qty"))
    )
    sellable_units = or_zero("available_qty")
    return offer_totals.join(available_stock, LISTING_KEY, "left").select(
        "org",
        "sku",
        "clearance_units",
        "expiry_units",
        sellable_units.alias("sellable_units"),
        "low_discount",
        "high_discount",
        "in_both",
        (F.col("clearance_units") + F.col("expiry_units") > sellable_units).alias(
            "overcommitted"
        ),
    )


def offer_overcommit(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag listings whose combined clearance and expiry offers exceed sellable stock or have conflicting discounts.

    Returns one row per listing on offer. A listing is `overcommitted` if its total quantity limit exceeds its org's
    sellable stock. Discounts conflict when `low_discount` and `high_discount` differ.
    """
    tables = Tables.of(spark, data)
    alerts = build_alert_list(ExpiryPlan(tables, as_of, policy.expiry).report)
    return check_commitments(
        _get_weighted_offers(tables, as_of, policy),
        offers.expiry_upload(alerts, as_of.run_date, policy.offers),
        tables["inventory"],
        tables["warehouse_dim"],
    )
