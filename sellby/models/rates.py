"""Daily demand rate estimates for cases where the three-day run rate is unreliable."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import or_zero
from sellby.keys import LISTING_KEY
from sellby.operators.demand import (
    aggregate_daily_units,
    filter_order_window,
    filter_purchases,
)
from sellby.operators.rows import keep_positive
from sellby.plans.availability import get_observed_days
from sellby.sources.tables import Inputs, Tables, read_table
from sellby.workspace import materialize

SMOOTHING_ALPHA = 0.1
FIT_ITERATIONS = 10
# Each org's factors take about 500 bytes, so this caps the broadcast at about 5 MB.
MAX_BROADCAST_ORGS = 10_000


def compute_croston_rates(
    daily_units: DataFrame, start_date: date, alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Exponentially smooth demand size and inter-demand interval separately (Croston, 1972).

    Each listing's demand days are reduced within a single row, from an array with at most one entry per day.
    """

    def build_state(day: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            day.alias("day"),
            size.cast("double").alias("size"),
            interval.cast("double").alias("gap"),
        )

    def smooth(previous: Column, observed: Column) -> Column:
        return F.coalesce((1 - alpha) * previous + alpha * observed, observed)

    def update_state(state: Column, demand: Column) -> Column:
        interval = F.datediff(demand["order_day"], state["day"])
        return build_state(
            demand["order_day"],
            smooth(state["size"], demand["units"]),
            smooth(state["gap"], interval),
        )

    initial_state = build_state(
        F.lit(start_date - timedelta(days=1)), F.lit(None), F.lit(None)
    )
    size = F.col("smoothed.size")
    interval = F.col("smoothed.gap")
    return (
        keep_positive(daily_units, "units")
        .groupBy(LISTING_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("order_day", "units"))).alias(
                "demands"
            )
        )
        .withColumn("smoothed", F.aggregate("demands", initial_state, update_state))
        .select(
            *LISTING_KEY,
            F.size("demands").cast("bigint").alias("demand_days"),
            size.alias("smoothed_size"),
            interval.alias("smoothed_gap"),
            (size / interval).alias("daily_rate"),
        )
    )


def intermittent_demand_rates(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Estimate a smoothed daily rate that also handles slow-moving listings, whose run rate is missing or too high.

    Returns one row per listing with positive net sales on any day of the last five weeks. `daily_rate` is the smoothed
    demand size divided by the smoothed inter-demand interval in days.
    """
    start_date, end_date = as_of.history()
    order_lines = filter_order_window(
        read_table(spark, data, "order_line"), start_date, end_date
    )
    return compute_croston_rates(aggregate_daily_units(order_lines), start_date)


def fit_demand_levels(
    listing_days: DataFrame,
    start_date: date,
    end_date: date,
    iterations: int = FIT_ITERATIONS,
) -> DataFrame:
    """Fit `units = listing level x org-day factor` by iterative proportional fitting.

    Listings are aggregated to one row each and are not shuffled again. Each iteration joins them to the
    factors (one row per org) and partially aggregates their levels per day within each task.
    """
    day_offsets = range((end_date - start_date).days + 1)
    offset = F.col("offset")
    units = F.col("units")
    level = F.col("demand_level")
    listings = materialize(
        listing_days.withColumn("offset", F.datediff("order_day", F.lit(start_date)))
        .groupBy(LISTING_KEY)
        .agg(
            F.count("*").alias("open_days"),
            F.sum(units).alias("units"),
            F.array(
                *(F.max(F.when(offset == day, units)) for day in day_offsets)
            ).alias("sold"),
        )
    )

    def compute_day_factor(units_sold: Column) -> Column:
        return or_zero(
            F.try_divide(
                F.sum(units_sold), F.sum(F.when(units_sold.isNotNull(), level))
            )
        )

    new_factors = F.array(
        *(compute_day_factor(F.col("sold")[day]) for day in day_offsets)
    ).alias("factors")
    available_day_factors = F.zip_with(
        "sold",
        "factors",
        lambda units_sold, factor: F.when(units_sold.isNull(), 0.0).otherwise(factor),
    )
    new_level = or_zero(
        F.try_divide(
            units,
            F.aggregate(available_day_factors, F.lit(0.0), lambda acc, x: acc + x),
        )
    )
    can_broadcast = listings.select("org").distinct().count() <= MAX_BROADCAST_ORGS
    with_levels = listings.withColumn("demand_level", units / F.col("open_days"))
    for _ in range(iterations - 1):
        factors = materialize(with_levels.groupBy("org").agg(new_factors))
        with_factors = listings.join(
            F.broadcast(factors) if can_broadcast else factors, "org"
        )
        with_levels = with_factors.withColumn("demand_level", new_level)
    return with_levels.select(*LISTING_KEY, "open_days", "units", "demand_level")


def stockout_adjusted_demand(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Estimate each listing's baseline daily demand from its in-stock days, controlling for org-wide day effects.

    Returns one row per listing observed as available in the last five weeks. Unlike a simple mean, `demand_level` does
    not underestimate a listing that was out of stock on its org's peak days.
    """
    tables = Tables.of(spark, data)
    start_date, end_date = as_of.history()
    listing_days = get_observed_days(
        tables,
        filter_purchases(tables["order_line"], start_date, end_date),
        start_date,
        end_date,
    )
    return fit_demand_levels(
        listing_days.filter(~F.col("sold_out")), start_date, end_date
    )
