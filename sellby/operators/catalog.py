"""Operators for the commerce system's product, warehouse, price and cost tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.clock import RunClock, midnight_epoch
from sellby.functions import labels
from sellby.functions.dates import forecast_week
from sellby.functions.prices import base_price
from sellby.keys import LISTING_KEY, STOCK_ITEM_KEY
from sellby.operators.rows import all_of, select_distinct
from sellby.policy import Assortment

ACTIVE = "A"
# Forecast sales metrics. They are reported alongside a markdown but are not used to compute it.
FORECAST_METRICS = ["sold_this_week", "sold_last_week", "daily_rate"]


def warehouse_label() -> Column:
    return labels.display_label(F.col("warehouse_id"), " - ", F.col("title"))


def get_active_warehouses(warehouse_dim: DataFrame) -> DataFrame:
    """Return the warehouses that are active in the commerce system, with their org and label."""
    return warehouse_dim.filter(F.col("status") == ACTIVE).select(
        "warehouse_id", "org", warehouse_label().alias("physical_warehouse")
    )


def get_primary_warehouses(warehouse_dim: DataFrame) -> DataFrame:
    """Return each org's primary warehouse (lowest id), which determines the org's time zone and costs."""
    return (
        warehouse_dim.filter(F.col("org").isNotNull())
        .groupBy("org")
        .agg(
            F.min("warehouse_id").alias("warehouse_id"),
            F.min_by("time_zone", "warehouse_id").alias("time_zone"),
        )
    )


def get_org_time_zones(warehouse_dim: DataFrame) -> DataFrame:
    return get_primary_warehouses(warehouse_dim).select("org", "time_zone")


def collect_time_zones(warehouse_dim: DataFrame) -> list[str]:
    """Collect the distinct time zones to the driver. This is safe because only a few hundred exist."""
    return sorted(
        row.time_zone
        for row in warehouse_dim.select("time_zone").dropna().distinct().collect()
    )


def filter_assortment(product: DataFrame, scope: Assortment) -> DataFrame:
    """Filter products to a job's segments, departments and storage type, using exact string matching."""
    department = labels.department_code(F.col("catalogue_num"))
    conditions = [F.col("segment").isin(*scope.segments)]
    if scope.departments is not None:
        conditions.append(department.isin(*scope.departments))
    if scope.skipped_departments:
        conditions.append(~department.isin(*scope.skipped_departments))
    if scope.storage_type is not None:
        conditions.append(F.col("storage_type") == scope.storage_type)
    return product.filter(all_of(conditions))


def get_sku_names(product: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each SKU with its bilingual storefront display name, `sku_name`, and any `extra_cols`."""
    return product.select(
        "sku",
        labels.display_label(F.col("name"), "<br>", F.col("name_en")).alias("sku_name"),
        *extra_cols,
    )


def get_list_prices(product_price: DataFrame) -> DataFrame:
    """Return price rows with `base_price` falling back to the current price."""
    return product_price.withColumn(
        "base_price", base_price(F.col("base_price"), F.col("price"))
    )


def attach_listing_keys(promotion: DataFrame, product_price: DataFrame) -> DataFrame:
    """Add `sku` and `org` by joining on `price_id`. Unmatched rows are dropped."""
    return promotion.join(product_price.select("price_id", *LISTING_KEY), "price_id")


def sku_master(
    inventory: DataFrame,
    product: DataFrame,
    warehouse_dim: DataFrame,
    product_price: DataFrame,
    scope: Assortment,
) -> DataFrame:
    """Return an assortment's labels, owner, prices and sellable stock per SKU and warehouse.

    Prices are included only if the org has an average-cost record for the SKU.
    """
    code = F.col("catalogue_num")
    sub_code = F.col("sub_catalogue_num")
    sub_category = labels.category_label(
        sub_code, labels.SUB_CATEGORY_WIDTH, F.col("sub_category_label")
    )
    warehouses = warehouse_dim.select(
        "warehouse_id", "org", warehouse_label().alias("warehouse")
    )
    return (
        inventory.join(filter_assortment(product, scope), "sku")
        .join(warehouses, "warehouse_id", "left")
        .join(
            get_list_prices(product_price).filter("has_cost_record"),
            LISTING_KEY,
            "left",
        )
        .select(
            "sku",
            "warehouse_id",
            "org",
            "warehouse",
            "name",
            "name_en",
            "catalogue_num",
            "price_code",
            "segment",
            labels.display_label(F.col("buyer_id"), " - ", F.col("buyer_name")).alias(
                "owner"
            ),
            labels.category_label(
                code, labels.DEPARTMENT_WIDTH, F.col("department_label")
            ).alias("department"),
            labels.category_label(
                code, labels.CATEGORY_WIDTH, F.col("category_label")
            ).alias("category"),
            F.coalesce(sub_category, F.lit("")).alias("sub_category"),
            "storage_type",
            "status",
            "tier",
            "price",
            "base_price",
            "cost",
            "avg_cost",
            "available_qty",
        )
    )


def forecast_daily_rate(this_week: Column, last_week: Column) -> Column:
    """Return the planners' daily rate: mean units per day over two weeks, rounded half away from zero."""
    return F.round((this_week + last_week) / 14).cast("bigint")


def get_local_forecasts(forecast: DataFrame) -> DataFrame:
    """Return forecasts for products sold directly from the warehouse, with their `daily_rate`."""
    rate = forecast_daily_rate(F.col("sold_this_week"), F.col("sold_last_week"))
    return forecast.filter(F.col("selling_local") == "Y").withColumn("daily_rate", rate)


def get_current_forecasts(forecast: DataFrame, as_of: RunClock) -> DataFrame:
    """Return forecasts for the week containing the run date."""
    return forecast.filter(F.col("week_start") == forecast_week(F.lit(as_of.run_date)))


def get_forecasts_with_prices(
    forecast: DataFrame,
    product: DataFrame,
    warehouse_dim: DataFrame,
    product_price: DataFrame,
    scope: Assortment,
    as_of: RunClock,
) -> DataFrame:
    """Return each listing's distinct forecasts for this week, with list price and cost if it has a price row.

    A listing has multiple rows when its forecasts differ across warehouses or revisions.
    """
    products = filter_assortment(product, scope).select(
        "sku",
        "storage_type",
        labels.category_number(F.col("catalogue_num")).alias("category_num"),
    )
    prices = get_list_prices(product_price).select(
        *LISTING_KEY, "price_id", "base_price", "cost", "price_code"
    )
    current_forecasts = get_local_forecasts(get_current_forecasts(forecast, as_of))
    org_forecasts = current_forecasts.join(
        warehouse_dim.select("warehouse_id", "org"), "warehouse_id"
    )
    # Deduplicate before joining on SKU, which would send all duplicates to the same task.
    return (
        select_distinct(org_forecasts, *LISTING_KEY, *FORECAST_METRICS)
        .join(products, "sku")
        .join(prices, LISTING_KEY, "left")
    )


def price_forecast(forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts under their price row's org. Identical unpriced forecasts become one null-org row."""
    org = F.when(F.col("price_id").isNotNull(), F.col("org")).alias("org")
    pricing_cols = ["base_price", "cost", "price_code", "storage_type", "category_num"]
    return select_distinct(forecasts, "sku", org, *pricing_cols, *FORECAST_METRICS)


def get_latest_costs(cost_history: DataFrame) -> DataFrame:
    """Return the rows for the latest day across the entire cost history."""
    return cost_history.filter(F.col("day") == cost_history.agg(F.max("day")).scalar())


def inventory_latest_cost(inventory: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Join sellable stock to each distinct average cost from the latest costing day.

    Items with no cost on that day get null; there is no fallback to an older cost.
    """
    return inventory.join(
        select_distinct(get_latest_costs(cost_history), *STOCK_ITEM_KEY, "avg_cost"),
        STOCK_ITEM_KEY,
        "left",
    )


def filter_recent_offers(promotion: DataFrame, as_of: RunClock) -> DataFrame:
    """Keep offers that start after the beginning of yesterday."""
    return promotion.filter(F.col("start_epoch") > midnight_epoch(as_of.day(-1)))


def latest_offers(promotion: DataFrame, as_of: RunClock) -> DataFrame:
    """Return the latest recent offer's start and `previous_discount` per price id. Ties go to the largest discount."""
    latest = F.max(
        F.struct("start_epoch", F.col("discount_pct").alias("previous_discount"))
    ).alias("latest")
    return (
        filter_recent_offers(promotion, as_of)
        .groupBy("price_id")
        .agg(latest)
        .select("price_id", "latest.*")
    )


def previous_discount(
    promotion: DataFrame, product_price: DataFrame, as_of: RunClock
) -> DataFrame:
    """Return the latest recent offer per listing. Assumes one price id per listing."""
    listing_offers = attach_listing_keys(latest_offers(promotion, as_of), product_price)
    return listing_offers.select(*LISTING_KEY, "start_epoch", "previous_discount")
