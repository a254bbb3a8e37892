"""Previews of the offers generated from today's clearance recommendations. No outputs are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.operators import offers
from sellby.plans.clearance import clearance_markdown
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs


def promotion_calendar(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the day's scheduled, quantity-limited offers across all slots."""
    recommendations = clearance_markdown(spark, data, as_of, policy)
    return offers.promotion_calendar(recommendations, as_of.run_date, policy.offers)


def main_flash_slot(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the main flash offers, which each org runs at noon or in the evening on its scheduled weekdays."""
    return promotion_calendar(spark, data, as_of, policy).filter(
        F.col("slot") == "main"
    )


def evening_flash_slot(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the evening flash offers for orgs that run a second flash sale each day."""
    return promotion_calendar(spark, data, as_of, policy).filter(
        F.col("slot") == "evening"
    )


def afternoon_slot(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the regular offers that run until the evening flash sale."""
    return promotion_calendar(spark, data, as_of, policy).filter(
        F.col("slot") == "afternoon"
    )


def overnight_slot(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the regular offers that run from midnight into the next day."""
    return promotion_calendar(spark, data, as_of, policy).filter(
        F.col("slot") == "overnight"
    )


def flash_deal_rows(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the flash-deal page rows for every org, including orgs without an upload file."""
    recommendations = clearance_markdown(spark, data, as_of, policy)
    return offers.flash_deal_rows(recommendations, as_of.run_date, policy.offers)
