"""Backtests for evaluating and tuning the run rate and the offer schedule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_HOUR, SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import hour_of_day, wall_clock_seconds
from sellby.functions.numeric import clamp_non_negative, total
from sellby.keys import LISTING_KEY
from sellby.operators.availability import get_sales_and_stockouts
from sellby.operators.catalog import get_org_time_zones, attach_listing_keys
from sellby.operators.demand import filter_order_window, get_history_range
from sellby.operators.rows import keep_positive
from sellby.plans.availability import build_listing_calendar
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.reports.promotions import filter_clearance_offers, add_offer_sales
from sellby.sources.tables import Inputs, Tables


def join_rates_with_actuals(daily_sales: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each listing's run rate per `run_date`, alongside the `actual` units sold that day.

    `calendar_rate` is an alternative whose denominator also includes in-stock days without orders. Stockout days
    are excluded from both the rates and the evaluation.
    """
    age, is_stockout = F.col("age"), F.col("closed")
    is_observation = (age > 0) & ~is_stockout
    units = total("units", where=is_observation)
    return (
        daily_sales.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(*LISTING_KEY, F.date_add("order_day", age).alias("run_date"))
        .agg(
            F.count_if(is_observation).alias("sales_days"),
            F.try_divide(units, F.count_if(is_observation)).alias("run_rate"),
            F.try_divide(units, lookback_days - F.count_if(is_stockout)).alias(
                "calendar_rate"
            ),
            total("units", where=age == 0).alias("actual"),
            F.bool_or((age == 0) & is_stockout).alias("closed"),
        )
        .filter((F.col("sales_days") > 0) & ~F.col("closed"))
        .drop("closed")
    )


def run_rate_backtest(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    history_days: int | None = None,
) -> DataFrame:
    """Backtest the run rate against historical daily sales, per org and number of observed sales days.

    The run rate ignores days without orders, so it overstates slow sellers and hides their expiry risk. A `bias`
    of 2 means that it predicted twice the units sold. The errors are mean absolute errors in units.
    `history_days` limits the evaluation to that many of the most recent days.
    """
    tables = Tables.of(spark, data)
    expiry_policy = policy.expiry
    start_date, end_date = get_history_range(
        tables["order_line"], as_of.day(-1), history_days
    )
    since = start_date - timedelta(days=expiry_policy.run_rate_days)
    lines = filter_order_window(tables["order_line"], since, end_date)
    daily_sales = get_sales_and_stockouts(
        lines, build_listing_calendar(tables, since, expiry_policy.snapshots_after)
    )
    actual, metrics = F.col("actual"), []
    for rate_col in ("run_rate", "calendar_rate"):
        metrics.append(
            F.when(F.sum(actual) > 0, F.sum(rate_col) / F.sum(actual)).alias(
                f"{rate_col}_bias"
            )
        )
        metrics.append(
            F.avg(F.abs(F.col(rate_col) - actual)).alias(f"{rate_col}_error")
        )
    return (
        join_rates_with_actuals(daily_sales, expiry_policy.run_rate_days)
        .filter(F.col("run_date").between(start_date, end_date))
        .groupBy("org", "sales_days")
        .agg(
            F.count("*").alias("predictions"),
            F.sum(actual).alias("actual_units"),
            *metrics,
        )
    )


def slot_performance(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare sales of completed clearance offers with their quantity limits, per org, local start hour and offer type.

    A slot whose offers often sell out should get a larger share of the stock. Sales are capped at each offer's limit.
    """
    sources = Tables.of(spark, data).open(
        "promotion", "product_price", "warehouse_dim", "order_line"
    )
    promotion, product_price, warehouse_dim, lines = sources
    start, end, limit, units = map(
        F.col, ("start_epoch", "end_epoch", "limit_quantity", "units")
    )
    limited_offers = keep_positive(
        filter_clearance_offers(promotion, policy.offers), "limit_quantity"
    )
    completed_offers = attach_listing_keys(
        limited_offers.filter((start < end) & (end <= as_of.epoch)), product_price
    )
    start_hour = hour_of_day(
        wall_clock_seconds(F.timestamp_seconds(start), F.col("time_zone"))
    )
    sold_units = F.sum(F.least(clamp_non_negative(units), limit))
    return (
        add_offer_sales(completed_offers, filter_order_window(lines))
        .join(get_org_time_zones(warehouse_dim), "org")
        .groupBy(
            "org",
            start_hour.alias("start_hour"),
            F.col("is_flash").eqNullSafe("Y").alias("flash"),
        )
        .agg(
            F.count("*").alias("offers"),
            F.count_if(units <= 0).alias("unsold_offers"),
            F.count_if(units >= limit).alias("sold_out_offers"),
            F.sum(limit).alias("offered_units"),
            sold_units.alias("sold_units"),
            (sold_units / F.sum(limit)).alias("fill_rate"),
            (sold_units * SECONDS_PER_HOUR / F.sum(end - start)).alias(
                "units_per_offer_hour"
            ),
        )
    )
