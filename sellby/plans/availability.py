"""Availability of all listings, shared by expiry control, the stock-out reports and the demand models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.operators import availability
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs, Tables


def build_listing_calendar(
    tables: Tables,
    start_date: date | None = None,
    since: str | None = DEFAULT_POLICY.expiry.snapshots_after,
) -> DataFrame:
    """Return listing snapshots with their sales day, optionally from `start_date` onward."""
    return availability.availability_calendar(
        *tables.open("listing_history", "warehouse_dim"), since, start_date
    )


def get_observed_days(
    tables: Tables, order_lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return `sold_out` and ordered `units` per listing and `order_day` with known availability in the date range."""
    calendar = build_listing_calendar(tables, start_date).filter(
        F.col("sales_day") <= F.lit(end_date)
    )
    return availability.get_states_with_sales(calendar, order_lines)


def availability_calendar(
    spark: SparkSession, data: Inputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every nightly listing snapshot with the local sales day it applies to.

    An evening snapshot records whether the listing could be ordered the next day, in its org's time zone. Duplicate
    and conflicting snapshots are retained. Orgs without a warehouse have no time zone and are excluded.
    """
    return build_listing_calendar(
        Tables.of(spark, data), since=policy.expiry.snapshots_after
    )
