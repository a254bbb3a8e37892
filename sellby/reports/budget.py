"""Prioritize markdowns when an org's budget cannot cover them all.

An initial markdown depends only on margin and time, so it also discounts stock that would have sold anyway. This
module compares the cost of each markdown with the waste that it could prevent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import round_to_bigint
from sellby.functions.prices import promo_price
from sellby.keys import BATCH_KEY
from sellby.operators.rows import keep_positive
from sellby.operators.running import rank_in_large_groups
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.reports.waste import project_batch_waste
from sellby.sources.tables import Inputs


def compute_markdown_payback(
    markdowns: DataFrame, projected_waste: DataFrame
) -> DataFrame:
    """Compute each markdown's cost, the revenue recoverable from its at-risk units, and `payback` (revenue / cost).

    A batch without a projection is treated as entirely at risk. Markdowns without a positive cost are excluded.
    """
    base_price = F.col("base_price")
    quantity = F.col("qty_to_clear")
    discounted_price = promo_price(base_price, F.col("discount"))
    units_at_risk = F.least(quantity, "waste_units")
    return (
        markdowns.join(
            projected_waste.select(*BATCH_KEY, "waste_units"), BATCH_KEY, "left"
        )
        .select(
            *BATCH_KEY,
            "org",
            "discount",
            quantity,
            units_at_risk.alias("units_at_risk"),
            (quantity * round_to_bigint((base_price - discounted_price) * 100)).alias(
                "markdown_cents"
            ),
            (units_at_risk * round_to_bigint(discounted_price * 100)).alias(
                "recoverable_cents"
            ),
        )
        .transform(keep_positive, "markdown_cents")
        .withColumn("payback", F.col("recoverable_cents") / F.col("markdown_cents"))
    )


def allocate_markdown_budget(
    scored_markdowns: DataFrame, budget_share: float
) -> DataFrame:
    """Fund each org's markdowns by descending payback while cumulative cost is within `budget_share` of the total."""
    cumulative_cost = F.col("cumulative")
    is_funded = (F.col("units_at_risk") > 0) & (
        cumulative_cost <= F.col("group_total") * budget_share
    )
    return rank_in_large_groups(
        scored_markdowns, "org", [F.desc("payback"), *BATCH_KEY], "markdown_cents"
    ).select(
        *scored_markdowns.columns,
        F.col("group_position").alias("priority"),
        cumulative_cost.alias("cumulative_cents"),
        is_funded.alias("funded"),
    )


def markdown_budget_plan(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    budget_share: float = 0.5,
) -> DataFrame:
    """Rank today's markdowns by preventable waste per cent of cost, and flag those that fit the budget.

    One row per batch, with its `priority` within its org. The budget is `budget_share` of the org's total markdown
    cost. A batch that is projected to sell out at its current sales rate is never `funded`.
    """
    plan = AggregatedClearancePlan.of(spark, data, as_of, policy)
    markdowns = plan.batch_markdowns("org", "qty_to_clear", "base_price")
    return allocate_markdown_budget(
        compute_markdown_payback(markdowns, project_batch_waste(plan.tables, as_of)),
        budget_share,
    )
