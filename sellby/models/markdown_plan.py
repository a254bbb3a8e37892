"""Plan the daily discounts that maximize revenue from a listing's clearance batches.

A listing has one price per day and sells the batch with the earliest cutoff first. Stock left at its cutoff has no
salvage value and its cost is sunk, so the objective is revenue. On a fitted demand curve, the optimal sales rate is
the most uniform one that meets every cutoff (following Gallego and van Ryzin, 1994), unless a higher price earns more
despite leaving waste. Each day's price is therefore set by the binding cutoff: the one with the most cumulative stock
per remaining day. Discounts must be multiples of a fixed step, so several strategies for rounding the ideal discount
are simulated and the best is selected.

Each listing is planned within a single row, with at most one array entry per calendar day. Its batches remain
separate rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.discounts import max_allowed_discount, offered_discount
from sellby.functions.numeric import clamp_non_negative
from sellby.functions.prices import promo_price
from sellby.keys import BATCH_KEY, LISTING_KEY
from sellby.models.response import (
    get_sale_or_discount_days,
    expected_rate,
    fit_demand_curves,
)
from sellby.operators import pricing
from sellby.operators.demand import get_history_range
from sellby.operators.lookups import join_lookup
from sellby.operators.running import SlicedWindow, add_running_totals
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.policy import DEFAULT_POLICY, ClearancePolicy, Policy
from sellby.sources.tables import Inputs
from sellby.workspace import materialize

# The ideal discount is rounded up when it is within this fraction of a step of the next multiple.
ROUNDING_OFFSETS = (0.0, 0.5, 0.999)
# Each day sells the units between offsets `start` and `end` in the listing's batch queue.
_SCHEDULE_TYPE = "array<struct<discount: bigint, start: double, end: double>>"


def _discounted_price(discount: Column) -> Column:
    return promo_price(F.col("base_price"), discount)


def _demand_rate(discount: Column) -> Column:
    return expected_rate(discount / 100)


def _sellout_discount(
    day: Column,
    depleted_units: Column,
    rounding_offset: Column,
    policy: ClearancePolicy,
) -> Column:
    """Return the rounded discount needed to meet all cutoffs after `day`, with `depleted_units` sold or expired."""
    remaining_cutoffs = F.filter("cutoffs", lambda cutoff: cutoff["selling_days"] > day)
    required_rate = F.array_max(
        F.transform(
            remaining_cutoffs,
            lambda cutoff: (cutoff["units"] - depleted_units)
            / (cutoff["selling_days"] - day),
        )
    )
    ideal_discount = (
        clamp_non_negative(
            F.try_divide(F.log(required_rate / F.col("level")), F.col("response"))
        )
        * 100
    )
    return (
        F.floor(ideal_discount / policy.discount_multiple + rounding_offset)
        * policy.discount_multiple
    )


def _simulate_schedule(
    min_discount: Column,
    max_discount: Column,
    rounding_offset: Column,
    policy: ClearancePolicy,
) -> Column:
    """Simulate a listing's daily sales at the sell-out discount, clamped between `min_discount` and `max_discount`."""

    def append_day(schedule: Column, day: Column) -> Column:
        units_past_cutoff = F.array_max(
            F.filter("cutoffs", lambda cutoff: cutoff["selling_days"] <= day)["units"]
        )
        depleted_units = F.greatest(
            F.try_element_at(schedule, F.lit(-1))["end"], units_past_cutoff, F.lit(0.0)
        )

        def build_entry(discount: Column) -> Column:
            end = F.least(depleted_units + _demand_rate(discount), "stock")
            return F.struct(
                discount.alias("discount"),
                depleted_units.alias("start"),
                end.alias("end"),
            )

        discount = F.greatest(
            min_discount,
            F.least(
                _sellout_discount(day, depleted_units, rounding_offset, policy),
                max_discount,
            ),
        )
        return F.concat(schedule, F.transform(F.array(discount), build_entry))

    last_day = F.array_max(F.col("cutoffs")["selling_days"]) - 1
    return F.aggregate(
        F.sequence(F.lit(0), last_day), F.array().cast(_SCHEDULE_TYPE), append_day
    )


def _total_units(schedule: Column) -> Column:
    return F.aggregate(
        schedule, F.lit(0.0), lambda acc, day: acc + (day["end"] - day["start"])
    )


def _total_revenue(schedule: Column) -> Column:
    daily_revenue = F.transform(
        schedule,
        lambda day: (day["end"] - day["start"]) * _discounted_price(day["discount"]),
    )
    return F.aggregate(daily_revenue, F.lit(0.0), lambda acc, revenue: acc + revenue)


def choose_schedules(listings: DataFrame, policy: ClearancePolicy) -> DataFrame:
    """Add the highest-revenue `schedule` to rows from `build_listing_queues` that have a `level` and a `response`."""
    allowed_discounts = F.sequence(
        F.lit(0), F.col("deepest"), F.lit(policy.discount_multiple)
    )
    revenue_sort_keys = F.transform(
        allowed_discounts,
        lambda discount: F.struct(
            -_demand_rate(discount) * _discounted_price(discount),
            discount.alias("discount"),
        ),
    )
    peak_revenue_discount = F.col("earns_most")

    def build_strategy(
        min_discount: Column, max_discount: Column, rounding_offset: float
    ) -> Column:
        return F.struct(
            min_discount.cast("bigint").alias("lowest"),
            max_discount.alias("highest"),
            F.lit(rounding_offset).alias("up"),
        )

    # Keeping the first day's discount fixed can earn more than increasing it for the last few units.
    fixed_discounts = [
        F.least(
            _sellout_discount(F.lit(0), F.lit(0), F.lit(offset), policy),
            peak_revenue_discount,
        )
        for offset in (0.0, 1.0)
    ]
    strategies = F.array(
        *(
            build_strategy(F.lit(0), peak_revenue_discount, offset)
            for offset in ROUNDING_OFFSETS
        ),
        *(build_strategy(discount, discount, 0.0) for discount in fixed_discounts),
    )
    schedules = F.transform(
        strategies,
        lambda strategy: _simulate_schedule(
            strategy["lowest"], strategy["highest"], strategy["up"], policy
        ),
    )
    best = F.array_min(
        F.transform(
            schedules,
            lambda schedule: F.struct(
                -_total_revenue(schedule), schedule.alias("days")
            ),
        )
    )
    return (
        listings.withColumn(
            "deepest",
            max_allowed_discount(F.col("base_price"), F.col("floor_price"), policy),
        ).withColumn("earns_most", F.array_min(revenue_sort_keys)["discount"])
        # Emit the schedule from a generator so it is evaluated once, however often it is referenced.
        .withColumn("schedule", F.explode(F.array(best["days"])))
    )


def build_listing_queues(batches: DataFrame, *metric_cols: str) -> DataFrame:
    """Return each listing's `stock`, the maximum of each of `metric_cols`, and `cutoffs` with cumulative units due."""
    max_aggs = [
        F.max(name).alias(name) for name in ("base_price", "floor_price", *metric_cols)
    ]
    cutoffs = F.collect_list(F.struct("selling_days", "units")).alias("cutoffs")
    return (
        batches.groupBy(*LISTING_KEY, "selling_days")
        .agg(F.sum("qty_to_clear").alias("units"), *max_aggs)
        .withColumn(
            "units",
            F.sum("units").over(
                Window.partitionBy(LISTING_KEY).orderBy("selling_days")
            ),
        )
        .groupBy(LISTING_KEY)
        .agg(cutoffs, F.max("units").alias("stock"), *max_aggs)
    )


def expand_daily_schedule(
    batches: DataFrame, listing_schedules: DataFrame, start_date: date
) -> DataFrame:
    """Return one row per batch and remaining day, with the listing's price and the sales allocated to the batch."""
    quantity = F.col("qty_to_clear")
    discount = F.col("today.discount")
    queue_window = SlicedWindow(
        LISTING_KEY,
        ["selling_days", "expire_epoch", "warehouse_id"],
        F.col("selling_days"),
    )
    batch_details = batches.select(
        *BATCH_KEY, "org", "selling_days", "qty_to_clear", "base_price"
    )
    queued_batches = add_running_totals(
        batch_details, queue_window, emptied_at=quantity
    )

    def get_remaining_units(offset_col: str) -> Column:
        return F.least(
            clamp_non_negative(F.col("emptied_at") - F.col(offset_col)), quantity
        )

    units = get_remaining_units("today.start") - get_remaining_units("today.end")
    return (
        join_lookup(
            queued_batches,
            listing_schedules.select(*LISTING_KEY, "schedule", "response_clipped"),
            LISTING_KEY,
        )
        .select(
            "*",
            F.posexplode(F.slice("schedule", 1, F.col("selling_days"))).alias(
                "day", "today"
            ),
        )
        .select(
            *BATCH_KEY,
            "org",
            F.date_add(F.lit(start_date), "day").alias("plan_date"),
            discount.alias("discount"),
            _discounted_price(discount).alias("promo_price"),
            units.alias("expected_units"),
            (units * _discounted_price(discount)).alias("expected_revenue"),
            get_remaining_units("today.end").alias("units_left"),
            "response_clipped",
        )
    )


def get_eligible_batches(
    plan: AggregatedClearancePlan, candidates: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the batches eligible for markdown, with `agg_exprs` computed over each batch's `candidates`."""
    eligible = pricing.exclude_restricted(candidates, plan.policy.restrictions)
    selling_days = (F.max("days_to_ship") + 1).alias("selling_days")
    per_batch = eligible.groupBy(*BATCH_KEY, "org", "qty_to_clear", "base_price").agg(
        selling_days, *agg_exprs
    )
    return materialize(
        join_lookup(per_batch, plan.offerable.select("sku", "floor_price"), ["sku"])
    )


def _plan_schedules(
    plan: AggregatedClearancePlan, listings: DataFrame, history_days: int | None
) -> DataFrame:
    start_date, end_date = get_history_range(
        plan.tables["order_line"], plan.as_of.day(-1), history_days
    )
    # A listing with neither sales nor discounts still needs its category's demand curve.
    listing_days = get_sale_or_discount_days(
        plan.tables, start_date, end_date
    ).unionByName(listings.select(LISTING_KEY), allowMissingColumns=True)
    curves = fit_demand_curves(
        listing_days.fillna(0, ["units", "discount"]),
        plan.tables["product"],
        (end_date - start_date).days + 1,
    )
    return choose_schedules(listings.join(curves, LISTING_KEY), plan.policy)


def optimal_markdown_plan(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    history_days: int | None = None,
) -> DataFrame:
    """Plan each clearance batch's daily discount up to its cutoff, subject to its price floor and the discount cap.

    Returns one row per batch and `plan_date`, with that day's expected units and revenue. A listing's batches share
    each day's discount. `units_left` on the last day is the expected waste. Demand is fitted on the full
    history, or only the latest `history_days` if given.
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    batches = get_eligible_batches(plan, plan.candidates)
    return expand_daily_schedule(
        batches,
        _plan_schedules(plan, build_listing_queues(batches), history_days),
        as_of.run_date,
    )


def compare_strategies(
    listing_schedules: DataFrame, policy: ClearancePolicy
) -> DataFrame:
    """Return expected units, waste and revenue per org at full price, at the rule-based discount and as planned."""
    fixed_discounts = {
        "full_price": F.lit(0),
        "todays_markdown": F.least("rule_discount", "deepest"),
    }
    schedules = {
        name: _simulate_schedule(discount, discount, F.lit(0), policy)
        for name, discount in fixed_discounts.items()
    }
    schedules["planned"] = F.col("schedule")
    strategy_rows = [
        F.struct(F.lit(name).alias("strategy"), schedule.alias("days"))
        for name, schedule in schedules.items()
    ]
    units = _total_units(F.col("days"))
    return (
        listing_schedules.select(
            "org", "stock", "base_price", F.inline(F.array(strategy_rows))
        )
        .groupBy("org", "strategy")
        .agg(
            F.count("*").alias("listings"),
            F.sum(units).alias("expected_units"),
            F.sum(clamp_non_negative(F.col("stock") - units)).alias("expected_waste"),
            F.sum(_total_revenue(F.col("days"))).alias("expected_revenue"),
        )
    )


def markdown_plan_gain(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    history_days: int | None = None,
) -> DataFrame:
    """Compare the plan's expected revenue and waste with selling at full price and with keeping today's markdowns.

    Returns one row per org and strategy, to help decide whether to trial the plan. A listing's markdown today is the
    maximum across its batches. All three strategies are evaluated on the fitted demand curves and within the price
    floors, so the estimated gain is only as accurate as those curves. See `optimal_markdown_plan` for `history_days`.
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    rule_discount = offered_discount(
        clamp_non_negative(F.max("raw_discount")), plan.policy
    ).alias("rule_discount")
    listings = build_listing_queues(
        get_eligible_batches(plan, plan.scored, rule_discount), "rule_discount"
    )
    return compare_strategies(
        _plan_schedules(plan, listings, history_days), plan.policy
    )
