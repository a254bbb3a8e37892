"""Sales reports: forecast accuracy, realised margin, ABC classification and hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, DAYS_PER_WEEK, RunClock
from sellby.functions.dates import hour_of_day, utc_date, wall_clock_seconds, week_start
from sellby.functions.numeric import or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY, STOCK_ITEM_KEY
from sellby.operators.catalog import (
    get_primary_warehouses,
    get_local_forecasts,
    get_org_time_zones,
    collect_time_zones,
)
from sellby.operators.demand import filter_order_window, filter_purchases
from sellby.operators.intervals import join_as_of
from sellby.operators.rows import keep_positive
from sellby.operators.running import rank_in_large_groups
from sellby.sources.tables import Inputs, Tables, read_table

# Cumulative percentage thresholds. A SKU gets the first class whose threshold exceeds the share of the org's units
# sold by higher-ranked SKUs.
ABC_CLASSES = {"A": 80, "B": 95}
LAST_ABC_CLASS = "C"


def aggregate_weekly_units(order_lines: DataFrame, weeks: DataFrame) -> DataFrame:
    """Sum `units` per listing and `week_start`, once for each distinct start weekday in `weeks`."""
    start_weekdays = weeks.agg(F.collect_set(F.weekday("week_start"))).scalar()
    return (
        order_lines.withColumn("start_weekdays", start_weekdays)
        .withColumn("start_weekday", F.explode("start_weekdays"))
        .groupBy(
            *LISTING_KEY,
            week_start(F.col("order_day"), F.col("start_weekday")).alias("week_start"),
        )
        .agg(F.sum("quantity").alias("units"))
    )


def forecast_accuracy(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compare forecast and actual sales per org and completed week.

    Includes only SKUs with a forecast, using the maximum daily rate per warehouse. `absolute_error` is the sum of
    per-SKU absolute errors, and `error_ratio` divides it by the units sold.
    """
    tables = Tables.of(spark, data)
    forecast, warehouse_dim, order_lines = tables.open(
        "forecast", "warehouse_dim", "order_line"
    )
    past_forecasts = forecast.filter(
        F.col("week_start") <= F.lit(as_of.day(-DAYS_PER_WEEK))
    )
    weekly_forecasts = (
        get_local_forecasts(past_forecasts)
        .filter(F.col("daily_rate").isNotNull())
        .groupBy(*STOCK_ITEM_KEY, "week_start")
        .agg(F.max("daily_rate").alias("daily_rate"))
        .join(warehouse_dim.select("warehouse_id", "org").dropna(), "warehouse_id")
        .groupBy(*LISTING_KEY, "week_start")
        .agg((F.sum("daily_rate") * DAYS_PER_WEEK).alias("planned"))
    )
    weekly_sales = aggregate_weekly_units(
        filter_order_window(order_lines, last=as_of.day(-1)), past_forecasts
    )
    actual_units = F.col("actual_units")
    return (
        weekly_forecasts.join(weekly_sales, [*LISTING_KEY, "week_start"], "left")
        .groupBy("org", "week_start")
        .agg(
            F.count("*").alias("skus"),
            F.sum("planned").alias("planned_units"),
            total("units").alias("actual_units"),
            F.sum(F.abs(F.col("planned") - or_zero("units"))).alias("absolute_error"),
        )
        .withColumn(
            "error_ratio",
            F.when(actual_units > 0, F.col("absolute_error") / actual_units),
        )
    )


def with_cost_as_of(
    sales: DataFrame, cost_history: DataFrame, warehouse_dim: DataFrame
) -> DataFrame:
    """Add the latest `cost` recorded on or before the order day at the org's primary warehouse, if any."""
    costs = (
        cost_history.dropna(subset="avg_cost")
        .join(get_primary_warehouses(warehouse_dim), "warehouse_id")
        .groupBy(*LISTING_KEY, "day")
        .agg(F.max("avg_cost").alias("cost"))
    )
    return join_as_of(sales, costs, LISTING_KEY, "order_day", "day").drop("day")


def realised_margin(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute revenue, cost of goods and units sold below cost per org, department and day.

    Each sale uses the average cost at its org's primary warehouse as of the order day. Sales with no cost are counted
    as `uncosted_units` and excluded from both revenue and cost to keep the two comparable.
    """
    tables = Tables.of(spark, data)
    order_lines, cost_history, warehouse_dim = tables.open(
        "order_line", "cost_history", "warehouse_dim"
    )
    sales = (
        filter_purchases(order_lines)
        .dropna(subset="unit_price")
        .groupBy(*LISTING_DAY_KEY, "department", "unit_price")
        .agg(F.sum("quantity").alias("quantity"))
    )
    quantity = F.col("quantity")
    price = F.col("unit_price")
    cost = F.col("cost")
    return (
        with_cost_as_of(sales, cost_history, warehouse_dim)
        .groupBy("org", "department", "order_day")
        .agg(
            total(quantity).alias("units"),
            total(quantity, where=cost.isNull()).alias("uncosted_units"),
            total(quantity, where=price < cost).alias("below_cost_units"),
            total(quantity * price, where=cost.isNotNull()).alias("revenue"),
            total(quantity * cost).alias("cost_of_goods"),
        )
    )


def sku_abc_classes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Classify each org's SKUs as fast (A), medium (B) or slow (C) movers by their share of units sold.

    Returns one row per listing with positive net sales. In descending sales order, class A covers the first 80% of the
    org's units and class B the next 15%. A SKU that spans a threshold gets the higher class.
    """
    order_lines = filter_order_window(read_table(spark, data, "order_line"))
    sku_sales = keep_positive(
        order_lines.groupBy("org", "sku").agg(total("quantity").alias("units")), "units"
    )
    cumulative_units = F.col("cumulative")
    org_units = F.col("group_total")
    preceding_units = cumulative_units - F.col("units")
    class_exprs = [
        F.when(preceding_units * 100 < org_units * percent, name)
        for name, percent in ABC_CLASSES.items()
    ]
    return rank_in_large_groups(
        sku_sales, "org", [F.desc("units"), "sku"], "units"
    ).select(
        "org",
        "sku",
        "units",
        F.col("group_position").alias("sales_rank"),
        (cumulative_units / org_units).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit(LAST_ABC_CLASS)).alias("abc_class"),
    )


def hourly_demand_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate orders and units by org, local weekday (Monday is 0) and hour, for sizing offer slots.

    `day_share` is the hour's fraction of the org's units sold on that weekday.
    """
    order_lines, warehouse_dim = Tables.of(spark, data).open(
        "order_line", "warehouse_dim"
    )
    wall_clock = wall_clock_seconds(
        F.col("ordered_at"), F.col("time_zone"), collect_time_zones(warehouse_dim)
    )
    local_seconds = F.col("local_seconds")
    return (
        filter_purchases(order_lines)
        .join(get_org_time_zones(warehouse_dim), "org")
        .withColumn("local_seconds", wall_clock)
        .groupBy(
            "org",
            F.weekday(utc_date(local_seconds)).cast("bigint").alias("local_weekday"),
            hour_of_day(local_seconds).alias("local_hour"),
        )
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
        )
        .withColumn(
            "day_share",
            F.col("units")
            / F.sum("units").over(Window.partitionBy("org", "local_weekday")),
        )
    )
