"""Waste projections under first-expired, first-out (FEFO) selling, and stock transfers to reduce waste."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, DAYS_PER_WEEK, RunClock
from sellby.functions.dates import days_left
from sellby.functions.numeric import clamp_non_negative, or_zero, total, round_to_bigint
from sellby.functions.prices import effective_cost
from sellby.keys import BATCH_KEY, LISTING_KEY
from sellby.operators.demand import (
    aggregate_bookings_and_sales,
    delivery_bookings,
    filter_order_window,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import top_n_per_key, keep_positive
from sellby.operators.running import add_preceding_max, add_running_totals
from sellby.operators.stock import fefo_window
from sellby.plans.stock import has_skewed_skus, get_tracked_batches
from sellby.policy import StockScope
from sellby.sources.tables import Inputs, Tables

ACTIVE_STOCK = StockScope(active_warehouses_only=True)
RUN_RATE_DAYS = 14
TRANSFER_DAYS = 3


def allocate_bookings(
    batches: DataFrame, bookings: DataFrame, crowded: bool = True
) -> DataFrame:
    """Allocate each listing's booked units to its batches in FEFO order.

    Adds `booked_units`, `free_units` and `free_so_far`, the running total of free units including the current batch.
    """
    quantity = F.col("quantity")
    with_bookings = join_lookup(batches, bookings, LISTING_KEY, "left")
    with_totals = add_running_totals(
        with_bookings, fefo_window(crowded), so_far=quantity
    )
    cumulative_free = clamp_non_negative(
        F.col("so_far") - clamp_non_negative("booking")
    )
    free_units = F.least(quantity, cumulative_free)
    allocation_cols = {
        "booked_units": quantity - free_units,
        "free_units": free_units,
        "free_so_far": cumulative_free,
    }
    return with_totals.withColumns(allocation_cols).drop("so_far", "booking")


def waste_under(allocated: DataFrame, crowded: bool, **demands: Column) -> DataFrame:
    """Add one waste column per scenario. `demands` maps each column name to the demand up to the batch's cutoff.

    Wasted units consume no demand, so a listing's cumulative waste is the maximum excess of cumulative free units over
    demand at any cutoff so far. This reduces the per-batch recurrence to a running maximum.
    """
    excess_cols = {
        name: F.col("free_so_far") - demand for name, demand in demands.items()
    }
    with_prior_waste = add_preceding_max(allocated, fefo_window(crowded), **excess_cols)
    return with_prior_waste.withColumns(
        {
            name: clamp_non_negative(excess - clamp_non_negative(name))
            for name, excess in excess_cols.items()
        }
    )


def project_waste(allocated: DataFrame, crowded: bool = True) -> DataFrame:
    """Split each batch's free units into `sold_units` and `waste_units`, given its `demand` until cutoff."""
    projected = waste_under(allocated, crowded, waste_units=F.col("demand"))
    return projected.withColumn(
        "sold_units", F.col("free_units") - F.col("waste_units")
    )


def _get_sellable_batches(tables: Tables, as_of: RunClock) -> DataFrame:
    is_shippable = (F.col("cutoff_epoch") > as_of.epoch) & F.col("org").isNotNull()
    batches = keep_positive(
        get_tracked_batches(tables, ACTIVE_STOCK), "quantity"
    ).filter(is_shippable)
    return batches.select(*BATCH_KEY, "org", "cutoff_epoch", "quantity")


def compute_trailing_units(order_lines: DataFrame, as_of: RunClock) -> DataFrame:
    """Sum each listing's paid units over the last two weeks, net of returns, as `units_14d`."""
    recent_lines = filter_order_window(order_lines, *as_of.history(RUN_RATE_DAYS))
    return recent_lines.groupBy(LISTING_KEY).agg(F.sum("quantity").alias("units_14d"))


def projected_demand(days: Column) -> Column:
    """Project demand over `days` at the `units_14d` run rate, rounded down to whole units."""
    return F.floor(F.col("units_14d") * days / RUN_RATE_DAYS)


def project_batch_waste(tables: Tables, as_of: RunClock, *extra_cols: str) -> DataFrame:
    """Project sold and wasted units for each sellable batch at the trailing two-week run rate."""
    batches = _get_sellable_batches(tables, as_of)
    is_skewed = has_skewed_skus(tables)
    orders = aggregate_bookings_and_sales(
        tables["order_line"], as_of, RUN_RATE_DAYS, F.sum("quantity").alias("units_14d")
    )
    return (
        allocate_bookings(batches, orders, is_skewed)
        .withColumns(
            {
                "days_left": days_left(F.col("cutoff_epoch"), as_of),
                "units_14d": clamp_non_negative("units_14d"),
            }
        )
        .withColumn("demand", projected_demand(F.col("days_left")))
        .transform(project_waste, is_skewed)
        .select(
            *BATCH_KEY,
            "org",
            "days_left",
            "units_14d",
            "free_units",
            "sold_units",
            "waste_units",
            *extra_cols,
        )
    )


def booking_allocation(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Allocate each org's bookings across its batches instead of deducting the full booking from every batch.

    Returns one row per sellable batch. The earliest cutoff is allocated first; `free_units` is the unbooked remainder.
    """
    tables = Tables.of(spark, data)
    batches = _get_sellable_batches(tables, as_of)
    allocated = allocate_bookings(
        batches, delivery_bookings(tables["order_line"], as_of), has_skewed_skus(tables)
    )
    return allocated.select(*batches.columns, "booked_units", "free_units")


def waste_projection(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Project the units of each batch left unsold at its cutoff under FEFO selling.

    Returns one row per sellable batch. Assumes the listing keeps its trailing two-week run rate (`units_14d`) and
    splits the batch's unbooked units into `sold_units` and `waste_units`.
    """
    return project_batch_waste(Tables.of(spark, data), as_of)


def waste_scenarios(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK, weeks: int = 5
) -> DataFrame:
    """Estimate the range and probability of waste per batch, using each recent week's sales as a demand scenario.

    Waste in every scenario calls for a markdown now. If it occurs only in a slow week, the markdown can wait for one.
    """
    tables = Tables.of(spark, data)
    batches = _get_sellable_batches(tables, as_of)
    is_skewed = has_skewed_skus(tables)
    days = days_left(F.col("cutoff_epoch"), as_of)
    weeks_ago = F.floor(F.datediff(F.lit(as_of.day(-1)), "order_day") / DAYS_PER_WEEK)
    weekly_units = F.array(
        *(
            clamp_non_negative(total("quantity", where=weeks_ago == week))
            for week in range(weeks)
        )
    )
    orders = aggregate_bookings_and_sales(
        tables["order_line"], as_of, weeks * DAYS_PER_WEEK, weekly_units.alias("paces")
    )
    demands = {
        f"waste_{week}": F.floor(or_zero(F.col("paces")[week]) * days / DAYS_PER_WEEK)
        for week in range(weeks)
    }
    waste_cols = [F.col(name) for name in demands]
    return (
        allocate_bookings(batches, orders, is_skewed)
        .transform(waste_under, is_skewed, **demands)
        .select(
            *BATCH_KEY,
            "org",
            days.alias("days_left"),
            "free_units",
            F.array_min(F.array(waste_cols)).alias("least_waste"),
            (sum(waste_cols) / weeks).alias("mean_waste"),
            F.array_max(F.array(waste_cols)).alias("most_waste"),
            (sum((waste > 0).cast("int") for waste in waste_cols) / weeks).alias(
                "waste_chance"
            ),
        )
    )


def top_expiry_risks(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK, top: int = 10
) -> DataFrame:
    """Rank each buyer's listings by projected waste cost, highest first.

    Returns up to `top` rows per buyer. `first_days_left` is the days to cutoff of the listing's first batch with waste.
    """
    tables = Tables.of(spark, data)
    unit_cost_cents = round_to_bigint(
        effective_cost(F.col("cost"), F.col("avg_cost")) * 100
    )
    risks = (
        keep_positive(project_batch_waste(tables, as_of), "waste_units")
        .groupBy(LISTING_KEY)
        .agg(
            F.sum("waste_units").alias("waste_units"),
            F.min("days_left").alias("first_days_left"),
        )
        .join(tables["product_price"], LISTING_KEY)
        .withColumn("waste_cents", F.col("waste_units") * unit_cost_cents)
        .transform(keep_positive, "waste_cents")
        .join(tables["product"].select("sku", "buyer_id"), "sku")
    )
    return top_n_per_key(
        risks, ["buyer_id"], top, F.desc("waste_cents"), *LISTING_KEY
    ).select(
        "buyer_id",
        F.col("rank").alias("risk_rank"),
        *LISTING_KEY,
        "waste_units",
        "waste_cents",
        "first_days_left",
    )


def match_transfers(listings: DataFrame) -> DataFrame:
    """Greedily match each SKU's `surplus` to its `need`, largest first, until either side is exhausted.

    The cumulative sums of both sides are sorted together. Each interval between consecutive sums maps to one source
    org and one destination org, which avoids a pairwise join. Each window partition has one row per org.
    """
    is_source = F.col("gives")
    org = F.col("org")
    interval_end = F.col("end")
    amount_window = Window.partitionBy("sku").orderBy(F.desc("amount"), "org")
    amount = F.col("amount")
    cumulative_amount = F.when(
        is_source, F.sum(F.when(is_source, amount)).over(amount_window)
    ).otherwise(F.sum(F.when(~is_source, amount)).over(amount_window))
    interval_window = Window.partitionBy("sku").orderBy(F.desc("end"))
    return (
        listings.select(
            *LISTING_KEY,
            (F.col("surplus") > 0).alias("gives"),
            F.greatest("surplus", "need").alias("amount"),
        )
        .transform(keep_positive, "amount")
        .withColumn("end", cumulative_amount)
        .select(
            "sku",
            F.last(F.when(is_source, org), ignorenulls=True)
            .over(interval_window)
            .alias("from_org"),
            F.last(F.when(~is_source, org), ignorenulls=True)
            .over(interval_window)
            .alias("to_org"),
            (
                interval_end - F.lead(interval_end, default=0).over(interval_window)
            ).alias("units"),
        )
        .dropna()
        .transform(keep_positive, "units")
    )


def stock_transfer_plan(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Plan stock transfers from orgs with projected waste to orgs with a shortfall, as an alternative to a markdown.

    Returns one row per SKU, source org and destination org. Only projected waste with at least three days left is
    transferred. An org with no projected waste can receive up to its shortfall against two weeks of sales.
    """
    shortfall = F.max("units_14d") - F.sum("free_units")
    by_listing = waste_projection(spark, data, as_of).groupBy(LISTING_KEY)
    return match_transfers(
        by_listing.agg(
            total("waste_units", where=F.col("days_left") >= TRANSFER_DAYS).alias(
                "surplus"
            ),
            F.when(F.sum("waste_units") == 0, shortfall).alias("need"),
        )
    )
