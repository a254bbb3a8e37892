"""Reports that explain the day's clearance markdowns, estimate their cost and project them forward."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.discounts import (
    escalate_discount,
    markdown_step,
    offered_discount,
)
from sellby.functions.labels import department_code
from sellby.functions.numeric import clamp_non_negative, bigint_lit, total
from sellby.keys import BATCH_KEY, LISTING_KEY
from sellby.operators.demand import LONG_WINDOW_DAYS
from sellby.operators.lookups import join_lookup
from sellby.operators.pricing import is_restricted
from sellby.operators.rows import select_distinct, keep_positive
from sellby.operators.stock import mapped_warehouses
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.policy import DEFAULT_POLICY, ClearancePolicy, Policy
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import run_in_parallel, materialize


def recommendation_changes(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each batch's recommendation with the previous day's run, so that only changes need approval.

    Both runs are computed from today's tables. Each batch is labeled 'added', 'dropped', 'deeper', 'eased' or 'same'
    based on its highest discount in each run.
    """
    tables = Tables.of(spark, data)

    def get_markdowns(clock: RunClock, prefix: str) -> DataFrame:
        batches = AggregatedClearancePlan(
            tables, clock, policy.clearance
        ).batch_markdowns("qty_to_clear")
        return batches.withColumnsRenamed(
            {"discount": f"{prefix}_discount", "qty_to_clear": f"{prefix}_qty"}
        )

    old_discount = F.col("old_discount")
    new_discount = F.col("new_discount")
    change = (
        F.when(old_discount.isNull(), "added")
        .when(new_discount.isNull(), "dropped")
        .when(new_discount > old_discount, "deeper")
        .when(new_discount < old_discount, "eased")
        .otherwise("same")
    )
    joined = get_markdowns(as_of.shifted(-1), "old").join(
        get_markdowns(as_of, "new"), BATCH_KEY, "full"
    )
    return joined.select(
        *BATCH_KEY,
        "old_discount",
        "new_discount",
        "old_qty",
        "new_qty",
        change.alias("change"),
    )


def compare_policies(
    scored: DataFrame, policies: Mapping[str, ClearancePolicy]
) -> DataFrame:
    """Summarize the offers from escalating previous discounts, per policy and org, in a single pass."""
    outcomes = []
    for name, policy in policies.items():
        step = markdown_step(F.col("days_to_ship"), F.col("shelf_life"), policy)
        raw_discount = escalate_discount(
            F.col("previous_discount"), F.col("sell_through"), step, policy
        )
        policy_discount = F.when(
            raw_discount > 0, offered_discount(raw_discount, policy)
        )
        outcomes.append(
            F.struct(
                F.lit(name).alias("policy"),
                policy_discount.alias("discount"),
                F.lit(policy.discount_cap).alias("cap"),
            )
        )
    discount = F.col("discount")
    offered_units = F.col("qty_to_clear") * F.col("copies")
    total_units = total(offered_units, where=discount.isNotNull())
    return (
        scored.filter(F.col("previous_discount").isNotNull())
        .select("org", "qty_to_clear", "copies", F.inline(F.array(*outcomes)))
        .groupBy("policy", "org")
        .agg(
            total("copies", where=discount.isNotNull()).alias("offered_rows"),
            total_units.alias("units"),
            total("copies", where=discount == F.col("cap")).alias("capped_rows"),
            F.try_divide(F.sum(discount * offered_units), total_units).alias(
                "mean_discount"
            ),
        )
    )


def markdown_policy_comparison(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the current policy with variants that ease discounts on fast sellers or escalate them on unsold SKUs.

    Returns one row per policy and org, before exemptions, with the rows and units that would be offered, the number
    of rows at the discount cap, and the unit-weighted mean discount.
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    policies = {
        "current": plan.policy,
        "ease_fast_sellers": replace(plan.policy, ease_fast_sellers=True),
        "escalate_unsold": replace(plan.policy, escalate_unsold=True),
    }
    return compare_policies(plan.scored, policies)


def classify_batch_outcomes(plan: AggregatedClearancePlan) -> DataFrame:
    """Label each pool batch with an `outcome`: 'marked_down' or the first reason it was skipped."""
    plan.pool, plan.prices = run_in_parallel(
        plan.tables.spark,
        lambda: materialize(plan.pool),
        lambda: materialize(plan.prices),
    )

    def build_flag_lookup(
        df: DataFrame, flag_name: str, *keys: Column | str
    ) -> DataFrame:
        return select_distinct(df, *keys, F.lit(True).alias(flag_name))

    batch_flags = plan.scored.groupBy(BATCH_KEY).agg(
        F.bool_or(clamp_non_negative("raw_discount") > 0).alias("discounted"),
        F.bool_or(is_restricted(plan.policy.restrictions)).alias("restricted"),
    )
    in_stock = keep_positive(plan.tables["inventory"], "available_qty")
    sellable = build_flag_lookup(
        in_stock, "sellable", "sku", F.col("warehouse_id").alias("inventory_id")
    )
    outcome = (
        F.when(
            F.col("discounted") & F.col("offerable") & ~F.col("restricted"),
            "marked_down",
        )
        .when(F.col("discounted"), "excluded")
        .when(~F.col("discounted"), "no_discount")
        .when(F.col("org").isNull(), "unmapped")
        .when(F.col("priced").isNull(), "no_price")
        .when(F.col("sellable").isNull(), "not_sellable")
        .otherwise("nothing_to_clear")
    )
    return (
        plan.pool.join(batch_flags, BATCH_KEY, "left")
        .transform(
            join_lookup,
            plan.offerable.select("sku", F.lit(True).alias("offerable")),
            ["sku"],
            "left",
        )
        .join(mapped_warehouses(plan.tables["warehouse_map"]), "warehouse_id", "left")
        .transform(
            join_lookup,
            build_flag_lookup(
                keep_positive(plan.prices, "base_price"), "priced", *LISTING_KEY
            ),
            LISTING_KEY,
            "left",
        )
        .transform(join_lookup, sellable, ["sku", "inventory_id"], "left")
        .select(*BATCH_KEY, "quantity", outcome.alias("outcome"))
    )


def clearance_funnel(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count pool batches by warehouse and outcome to show how many were marked down and why the rest were not.

    The outcomes, in funnel order, are 'unmapped', 'no_price', 'not_sellable', 'nothing_to_clear' (after bookings),
    'no_discount', 'excluded' (by an exemption or restriction) and 'marked_down'.
    """
    outcomes = classify_batch_outcomes(
        AggregatedClearancePlan.of(spark, data, as_of, policy)
    )
    return outcomes.groupBy("warehouse_id", "outcome").agg(
        F.count("*").alias("batches"),
        F.count_distinct("sku").alias("skus"),
        total("quantity").alias("units"),
    )


def markdown_cost_rollup(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll up the cost of today's markdowns by org and department.

    Each batch is counted once, at its highest discount. `list_value` is the units to clear times the base price, and
    `markdown_value` is the discount on that amount. `level` is 'department', 'org' (subtotal) or 'total' (grand total).
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    departments = plan.tables["product"].select(
        "sku", department_code(F.col("catalogue_num")).alias("department")
    )
    list_value = F.col("qty_to_clear") * F.col("base_price")
    level = F.when(F.grouping("org") == 1, "total").when(
        F.grouping("department") == 1, "org"
    )
    return (
        plan.batch_markdowns("org", "qty_to_clear", "base_price")
        .join(departments, "sku")
        .rollup("org", "department")
        .agg(
            level.otherwise("department").alias("level"),
            F.count("*").alias("batches"),
            F.count_distinct("sku").alias("skus"),
            F.sum("qty_to_clear").alias("units"),
            F.sum(list_value).alias("list_value"),
            F.sum(list_value * F.col("discount") / 100).alias("markdown_value"),
        )
        .transform(keep_positive, "batches")
        .select(
            "level",
            "org",
            "department",
            "batches",
            "skus",
            "units",
            "list_value",
            "markdown_value",
        )
    )


def project_markdowns(batches: DataFrame, policy: ClearancePolicy) -> DataFrame:
    """Escalate each batch's discount once a day until it sells out or its cutoff passes.

    Batches are independent, so each row folds over an array of days, avoiding a driver loop and a shuffle.
    """
    quantity = F.col("qty_to_clear")
    days_to_ship = F.col("days_to_ship")
    daily_rate = clamp_non_negative("units_4d") / LONG_WINDOW_DAYS
    num_runs = F.least(days_to_ship, F.ceil(F.try_divide(quantity, daily_rate)) - 1)

    def build_state(discount: Column, run_index: Column, capped_run: Column) -> Column:
        first_capped_run = F.coalesce(
            capped_run, F.when(discount == policy.discount_cap, run_index)
        )
        return F.struct(
            discount.alias("final_discount"), first_capped_run.alias("capped_run")
        )

    def advance_state(state: Column, run_index: Column) -> Column:
        days_left = days_to_ship - run_index
        step = markdown_step(days_left, F.col("shelf_life"), policy)
        raw_discount = escalate_discount(
            state["final_discount"],
            daily_rate * days_left / (quantity - daily_rate * run_index),
            step,
            policy,
        )
        return build_state(
            offered_discount(raw_discount, policy), run_index, state["capped_run"]
        )

    future_runs = F.array_remove(F.sequence(bigint_lit(0), num_runs), 0)
    final_state = F.aggregate(
        future_runs,
        build_state(F.col("discount"), bigint_lit(0), bigint_lit(None)),
        advance_state,
    )
    start_discount = F.col("discount").alias("start_discount")
    return batches.select(
        *BATCH_KEY,
        start_discount,
        num_runs.alias("runs"),
        F.inline(F.array(final_state)),
    )


def markdown_path(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Project the final discount of each of today's markdowns at the current sales rate.

    Returns one row per batch. `runs` is the number of daily runs until it sells out or passes its cutoff, and
    `capped_run` is the first run to reach the discount cap, where today is run 0.
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    batches = plan.batch_markdowns(
        "qty_to_clear", "days_to_ship", "shelf_life", "units_4d"
    )
    return project_markdowns(batches, plan.policy)
