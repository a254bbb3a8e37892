"""Stock scoring and markdown pricing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.functions import discounts, prices, risk
from sellby.keys import LISTING_KEY
from sellby.operators.catalog import FORECAST_METRICS
from sellby.operators.demand import (
    LONG_WINDOW_DAYS,
    SHORT_WINDOW_DAYS,
    fill_missing_demand,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct, keep_positive
from sellby.policy import ClearancePolicy, ExpiryPolicy, Restriction


def with_margin(df: DataFrame) -> DataFrame:
    """Add `effective_cost` and the `gross_margin` at the base price."""
    cost = prices.effective_cost(F.col("cost"), F.col("avg_cost"))
    return df.withColumns(
        {
            "effective_cost": cost,
            "gross_margin": prices.gross_margin(cost, F.col("base_price")),
        }
    )


def raise_expiry_alerts(stock: DataFrame, policy: ExpiryPolicy) -> DataFrame:
    """Add days of inventory (`doi`), the `alert` and the `amount_to_clear`."""
    rate = F.col("run_rate")
    days_left = F.col("days_left")
    doi = risk.days_of_inventory(
        F.col("quantity"),
        F.col("available_qty"),
        rate,
        F.col("org"),
        policy.pooled_stock_orgs,
    )
    alert = risk.expiry_alert(doi, days_left, rate)
    amount = risk.amount_to_clear(alert, doi, days_left, rate, F.col("running_total"))
    return stock.withColumns({"doi": doi, "alert": alert, "amount_to_clear": amount})


def price_expiry_alerts(alerts: DataFrame, policy: ExpiryPolicy) -> DataFrame:
    """Add margin, `discount` and `promo_price` to every alert row."""
    discount = discounts.expiry_discount(
        F.col("alert"),
        F.col("gross_margin"),
        F.col("days_left"),
        F.col("shelf_life"),
        F.col("outbound_days"),
        F.col("doi"),
        policy,
    )
    return (
        with_margin(alerts)
        .withColumn("discount", discount)
        .withColumn(
            "promo_price", prices.promo_price(F.col("base_price"), F.col("discount"))
        )
    )


def _filter_sellable(inventory_costs: DataFrame) -> DataFrame:
    return keep_positive(inventory_costs, "available_qty").withColumnRenamed(
        "warehouse_id", "inventory_id"
    )


def enrich_clearance(
    pool: DataFrame, listings: DataFrame, inventory_costs: DataFrame
) -> DataFrame:
    """Join mapped batches to sellable inventory costs and listings, giving one row per batch, cost and forecast."""
    with_costs = join_lookup(
        pool, _filter_sellable(inventory_costs), ["sku", "inventory_id"]
    )
    return with_margin(join_lookup(with_costs, listings, LISTING_KEY))


def get_distinct_margins(
    listings: DataFrame, inventory_costs: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate to one row per listing, inventory id and margin, counting forecast/cost combinations in `copies`.

    Margins are whole percentages, so cardinality stays low even with many conflicting forecasts and costs.
    Each row has the maximum `effective_cost` of its group.
    """
    group_columns = [
        column for column in listings.columns if column not in FORECAST_METRICS
    ]
    forecast_counts = listings.groupBy(group_columns).agg(F.count("*").alias("plans"))
    org_costs = _filter_sellable(inventory_costs).join(
        select_distinct(warehouses, "inventory_id", "org"), "inventory_id"
    )
    return (
        with_margin(join_lookup(org_costs, forecast_counts, LISTING_KEY))
        .groupBy(*group_columns, "inventory_id", "gross_margin")
        .agg(
            F.sum("plans").alias("copies"),
            F.max("effective_cost").alias("effective_cost"),
        )
    )


def quantity_to_clear(batches: DataFrame) -> DataFrame:
    """Add `qty_to_clear`. Subtracting the listing's full booking from every batch errs toward fewer markdowns."""
    with_bookings = fill_missing_demand(batches, "booking")
    return with_bookings.withColumn(
        "qty_to_clear", F.col("quantity") - F.col("booking")
    )


def attach_history(
    listings: DataFrame, demand: DataFrame, latest_offers: DataFrame
) -> DataFrame:
    """Add each listing's booking, trailing sales and previous discount."""
    joined = listings.join(demand, LISTING_KEY, "left").join(
        latest_offers.drop("start_epoch"), "price_id", "left"
    )
    return fill_missing_demand(joined, "units_2d", "units_4d")


def score_markdowns(candidates: DataFrame, policy: ClearancePolicy) -> DataFrame:
    """Add `raw_discount`: an initial markdown, or the previous discount escalated based on projected sell-through."""
    days_to_ship = F.col("days_to_ship")
    previous_discount = F.col("previous_discount")
    is_chilled = F.col("category_num").between(*policy.chilled_categories)
    chilled = policy.chilled_window
    other = policy.other_window
    use_long_window = days_to_ship >= F.when(
        is_chilled, chilled.long_from_days
    ).otherwise(other.long_from_days)
    scoring_columns = {
        "window_fraction": discounts.window_fraction(
            days_to_ship, F.col("reminder_days"), F.col("outbound_days")
        ),
        "step": discounts.markdown_step(days_to_ship, F.col("shelf_life"), policy),
        "window_days": F.when(use_long_window, LONG_WINDOW_DAYS)
        .otherwise(SHORT_WINDOW_DAYS)
        .cast("bigint"),
        "sell_through": risk.sell_through(
            F.when(use_long_window, F.col("units_4d")).otherwise(F.col("units_2d")),
            F.when(use_long_window, F.col("days_4d")).otherwise(F.col("days_2d")),
            days_to_ship,
            F.when(is_chilled, chilled.buffer_units).otherwise(other.buffer_units),
            F.col("qty_to_clear"),
        ),
    }
    initial_discount = discounts.initial_markdown(
        F.col("gross_margin"), F.col("window_fraction"), policy
    )
    escalated_discount = discounts.escalate_discount(
        previous_discount, F.col("sell_through"), F.col("step"), policy
    )
    raw_discount = F.when(previous_discount.isNull(), initial_discount).otherwise(
        escalated_discount
    )
    return candidates.withColumns(scoring_columns).withColumn(
        "raw_discount", raw_discount
    )


def finalize_discount(scored: DataFrame, policy: ClearancePolicy) -> DataFrame:
    """Filter to positive markdowns and add the final `discount`. Very small ones become 0 but are not dropped."""
    discount = discounts.offered_discount(F.col("raw_discount"), policy)
    return keep_positive(scored, "raw_discount").withColumn("discount", discount)


def exclude_skus(df: DataFrame, exemptions: DataFrame, job: str) -> DataFrame:
    """Drop the SKUs that are exempt from `job`."""
    return df.join(
        exemptions.filter(F.col("exempt_from") == job).select("sku"), "sku", "left_anti"
    )


def is_restricted(restrictions: Sequence[Restriction]) -> Column:
    """Return whether a row matches both the category number and price code of any restriction. Nulls never match."""
    category = F.col("category_num")
    code = F.col("price_code")
    matches = (
        category.eqNullSafe(rule.category_num) & code.eqNullSafe(rule.price_code)
        for rule in restrictions
    )
    return reduce(or_, matches, F.lit(False))


def exclude_restricted(df: DataFrame, restrictions: Sequence[Restriction]) -> DataFrame:
    """Drop restricted products, which are never marked down."""
    return df.filter(~is_restricted(restrictions))


def attach_price_floor(skus: DataFrame, floors: DataFrame) -> DataFrame:
    """Add each SKU's maximum `floor_price`, defaulting to 0. Expects one row per SKU in `skus`."""
    max_floors = floors.groupBy("sku").agg(F.max("floor_price").alias("floor_price"))
    return skus.join(max_floors, "sku", "left").fillna(0.0, ["floor_price"])


def price_markdowns(markdowns: DataFrame) -> DataFrame:
    """Add the customer prices, post-markdown margin and price floor priority."""
    base_price = F.col("base_price")
    discount = F.col("discount")
    promo_price = prices.promo_price(base_price, discount)
    uses_short_window = F.col("previous_discount").isNotNull() & (
        F.col("window_days") == SHORT_WINDOW_DAYS
    )
    return markdowns.withColumns(
        {
            "reported_sell_through": F.when(
                uses_short_window, F.col("sell_through")
            ).otherwise(0.0),
            "promo_price": promo_price,
            "shelf_price": prices.shelf_price(base_price, discount),
            "markdown_margin": prices.markdown_margin(
                F.col("effective_cost"), base_price, discount
            ),
            **prices.price_floor_priority(promo_price, F.col("floor_price")),
        }
    )
