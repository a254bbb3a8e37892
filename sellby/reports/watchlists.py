"""Watchlists for buyer review: stock that the pricing rules misprice or skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_before, days_left
from sellby.functions.discounts import max_allowed_discount
from sellby.functions.prices import promo_price
from sellby.keys import BATCH_KEY, LOCATION_KEY, STOCK_ITEM_KEY
from sellby.operators import pricing, stock
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.plans.stock import STOCK_SOURCES
from sellby.policy import DEFAULT_POLICY, Policy, StockScope
from sellby.sources.tables import Inputs, Tables


def price_floor_breaches(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find markdowns priced below their SKU's price floor and add the maximum allowed discount."""
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    base_price = F.col("base_price")
    floor_price = F.col("floor_price")
    return (
        plan.batch_markdowns("org", "qty_to_clear", "base_price", "floor_price")
        .withColumn("promo_price", promo_price(base_price, F.col("discount")))
        .filter(F.col("promo_price") < floor_price)
        .withColumn(
            "allowed_discount",
            max_allowed_discount(base_price, floor_price, plan.policy),
        )
    )


def withheld_markdowns(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return batches whose markdown is blocked only by an exemption or restriction, with their stock cost."""
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    exemptions = plan.tables["exemptions"].filter(F.col("exempt_from") == "clearance")
    reason = F.when(F.col("exempt_from").isNotNull(), "exempt").when(
        pricing.is_restricted(plan.policy.restrictions), "restricted"
    )
    return (
        pricing.finalize_discount(plan.scored, plan.policy)
        .transform(
            join_lookup,
            select_distinct(exemptions, "sku", "exempt_from"),
            ["sku"],
            "left",
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy(*BATCH_KEY, "org", "reason", "days_to_ship", "qty_to_clear")
        .agg(
            F.max("discount").alias("withheld_discount"),
            (F.max("effective_cost") * F.col("qty_to_clear")).alias("stock_cost"),
        )
    )


def _get_batches_with_flags(
    stock_batch: DataFrame, stock_balance: DataFrame, scope: StockScope
) -> DataFrame:
    """Aggregate per batch, flagging whether any location is `sellable` and any such one has a balance (`counted`)."""
    is_sellable = F.col("location_type").isin(*scope.location_types)
    balances = stock_balance.groupBy(LOCATION_KEY).agg(
        F.sum(stock.location_units()).alias("balance")
    )
    return (
        join_lookup(
            stock_batch,
            balances.withColumn("has_balance", F.lit(True)),
            LOCATION_KEY,
            "left",
        )
        .groupBy(BATCH_KEY)
        .agg(
            F.sum("balance").alias("quantity"),
            F.bool_or(is_sellable).alias("sellable"),
            F.bool_or(is_sellable & F.col("has_balance")).alias("counted"),
        )
    )


def expiry_blind_spots(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find stock classified as chilled in the commerce or warehouse system but excluded from expiry control.

    Returns one row per batch with a positive or unknown quantity. `reason` is the first expiry job filter that the
    batch fails. `quantity` is summed over all its locations. A recent receipt also excludes older batches from the job.
    """
    tables = Tables.of(spark, data)
    rules = policy.expiry
    stock_batch, stock_balance, product, warehouse_dim = tables.open(*STOCK_SOURCES)
    expiry = F.col("expire_epoch")
    received_date = F.col("received_date")
    cutoff = days_before(expiry, F.col("outbound_days"))
    is_checked, in_class, in_category = stock.tracking_conditions(rules.stock)
    is_dated = (expiry != 0) & cutoff.isNotNull()
    conditions = {
        "shelf_life_unchecked": is_checked,
        "other_storage_class": in_class,
        "other_category": in_category,
        "unknown_warehouse": F.col("time_zone").isNotNull(),
        "inactive_warehouse": (F.col("is_active") == 1)
        | F.lit(not rules.stock.active_warehouses_only),
        "unsellable_location": F.col("sellable"),
        "no_balance": F.col("counted"),
        "undated": is_dated,
        "unshippable": F.least(expiry, cutoff) > as_of.epoch,
        "no_receipt": received_date.isNotNull(),
        "recently_restocked": received_date < F.lit(as_of.day(-rules.settling_days)),
    }
    reason = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in conditions.items()
        )
    )
    chilled_products = product.filter(
        in_class | (F.col("storage_type") == rules.assortment.storage_type)
    )
    receipts = stock.latest_receipt(tables["inbound_item"]).select(
        *STOCK_ITEM_KEY, "received_date"
    )
    return (
        _get_batches_with_flags(
            stock_batch.join(chilled_products, "sku", "left_semi"),
            stock_balance,
            rules.stock,
        )
        .filter(F.col("quantity").isNull() | (F.col("quantity") > 0))
        .transform(join_lookup, chilled_products, ["sku"])
        .join(
            warehouse_dim.select("warehouse_id", "time_zone", "is_active"),
            "warehouse_id",
            "left",
        )
        .transform(join_lookup, receipts, STOCK_ITEM_KEY, "left")
        .withColumns(
            {"days_left": F.when(is_dated, days_left(cutoff, as_of)), "reason": reason}
        )
        .dropna(subset="reason")
        .select(*BATCH_KEY, "quantity", "days_left", "received_date", "reason")
    )
