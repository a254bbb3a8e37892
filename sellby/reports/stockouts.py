"""Stockout reports: stockout periods, lost sales and run rates that exclude sold-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import clamp_non_negative, or_zero, total
from sellby.keys import LISTING_KEY
from sellby.operators.availability import daily_states, get_sales_and_stockouts
from sellby.operators.demand import filter_order_window
from sellby.plans.availability import build_listing_calendar, get_observed_days
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs, Tables


def compute_trailing_rates(sales: DataFrame, rate_days: int) -> DataFrame:
    """Average each listing's `units` over its sales days in the `rate_days` days before each `run_date`.

    Each sales day is exploded into the run dates up to the next sales day, which avoids another aggregation. Each
    window partition has one row per day.
    """
    window = Window.partitionBy(LISTING_KEY).orderBy("order_day")
    days_ahead = F.col("ahead")
    window_cols = {
        "days_served": F.least(
            F.datediff(F.lead("order_day").over(window), "order_day"), F.lit(rate_days)
        )
    }
    unit_cols = [F.col("units")]
    for offset in range(1, rate_days):
        window_cols[f"age_{offset}"] = F.datediff(
            "order_day", F.lag("order_day", offset).over(window)
        )
        window_cols[f"units_{offset}"] = F.lag("units", offset).over(window)
        unit_cols.append(
            F.when(
                F.col(f"age_{offset}") + days_ahead <= rate_days,
                F.col(f"units_{offset}"),
            )
        )
    sales_days = sum(col.isNotNull().cast("bigint") for col in unit_cols)
    units = sum(map(or_zero, unit_cols))
    return (
        sales.withColumns(window_cols)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), "days_served")))
        .select(
            *LISTING_KEY,
            F.date_add("order_day", days_ahead).alias("run_date"),
            sales_days.alias("sales_days"),
            units.alias("units"),
            (units / sales_days).alias("run_rate"),
        )
    )


def rolling_run_rates(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each listing's trailing run rate (three days by default) as of every historical run date.

    Returns one row per listing and run date with sales in the lookback window, across all departments. A day is
    excluded if it had no orders or if all of its snapshots show the listing as sold out.
    """
    tables = Tables.of(spark, data)
    calendar = build_listing_calendar(tables, since=policy.expiry.snapshots_after)
    daily_sales = get_sales_and_stockouts(
        filter_order_window(tables["order_line"], last=as_of.day(-1)), calendar
    )
    rates = compute_trailing_rates(
        daily_sales.filter(~F.col("closed")), policy.expiry.run_rate_days
    )
    return rates.filter(F.col("run_date") <= F.lit(as_of.day()))


def find_stockout_periods(daily_states: DataFrame) -> DataFrame:
    """Group consecutive sold-out days into stockout periods. Each window partition has one row per day."""
    day = F.col("sales_day")
    window = Window.partitionBy(LISTING_KEY).orderBy(day)
    # Gaps and islands: the date minus the running count of sold-out days is constant within a period.
    period_id = F.unix_date(day) - F.count_if("sold_out").over(window)
    has_next_day = F.lead(day).over(window).eqNullSafe(F.date_add(day, 1))
    return (
        daily_states.withColumns({"spell": period_id, "next_day_known": has_next_day})
        .filter("sold_out")
        .groupBy(*LISTING_KEY, "spell")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("days"),
            F.max_by("next_day_known", day).alias("recovered"),
        )
        .drop("spell")
    )


def stockout_spells(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each stockout period and whether the listing was back in stock the next day.

    A day's state comes from its latest snapshot. A day with no snapshot ends the period with `recovered` set to false.
    """
    return find_stockout_periods(
        daily_states(build_listing_calendar(Tables.of(spark, data)))
    )


def lost_sales(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Estimate each listing's lost units on sold-out days from its average sales on in-stock days.

    Returns one row per listing with a stockout in the last five weeks. Any units sold on sold-out days are subtracted.
    `lost_units` is null for a listing that was never observed in stock.
    """
    tables = Tables.of(spark, data)
    start, end = as_of.history()
    is_sold_out = F.col("sold_out")
    in_stock_days = F.col("open_days")
    scaled_shortfall = (
        F.col("open_units") * F.col("out_days") - F.col("out_units") * in_stock_days
    )
    return (
        get_observed_days(
            tables, filter_order_window(tables["order_line"], start, end), start, end
        )
        .groupBy(LISTING_KEY)
        .agg(
            F.count_if(is_sold_out).alias("out_days"),
            F.count_if(~is_sold_out).alias("open_days"),
            total("units", where=is_sold_out).alias("out_units"),
            total("units", where=~is_sold_out).alias("open_units"),
        )
        .filter(F.col("out_days") > 0)
        .withColumn(
            "lost_units",
            F.try_divide(clamp_non_negative(scaled_shortfall), in_stock_days),
        )
    )
