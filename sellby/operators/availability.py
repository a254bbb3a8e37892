"""Daily listing availability, derived from the nightly listing snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, midnight_epoch
from sellby.functions.dates import instant, local_date
from sellby.functions.numeric import or_zero
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.operators.catalog import get_org_time_zones, collect_time_zones
from sellby.operators.days import aggregate_daily
from sellby.operators.demand import select_line_units

# The `available` flag is negative, zero or positive. Only zero means sold out.
_FLAG_SIGN_COUNT = 3


def availability_calendar(
    listing_history: DataFrame,
    warehouse_dim: DataFrame,
    since: str | None,
    first_day: date | None = None,
) -> DataFrame:
    """Assign each snapshot a `sales_day`: the day after it was taken, in its org's time zone.

    Excludes nightly runs on or before the ISO date `since`, and sales days before `first_day`.
    """
    snapshots = listing_history
    if since is not None:
        snapshots = snapshots.filter(F.col("day") > F.lit(date.fromisoformat(since)))
    snapshot_date = local_date(
        F.col("created_at"), F.col("time_zone"), collect_time_zones(warehouse_dim)
    )
    calendar = snapshots.join(get_org_time_zones(warehouse_dim), "org").select(
        *LISTING_KEY,
        F.date_add(snapshot_date, 1).alias("sales_day"),
        "available",
        "created_at",
        "time_zone",
    )
    if first_day is None:
        return calendar
    return filter_recent_snapshots(calendar, first_day).filter(
        F.col("sales_day") >= F.lit(first_day)
    )


def filter_recent_snapshots(snapshots: DataFrame, first_day: date) -> DataFrame:
    """Keep snapshots that could apply to `first_day` or later in any time zone. Supports predicate pushdown."""
    return snapshots.filter(
        F.col("created_at") >= instant(midnight_epoch(first_day) - 2 * SECONDS_PER_DAY)
    )


def sales_with_availability(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join each sales day to its distinct `available` flags. The flag is null if none was reported.

    Snapshots with the same flag are aggregated into a `snapshots` count before the join to limit fan-out.
    """
    flag_counts = calendar.groupBy(
        *LISTING_KEY, F.col("sales_day").alias("order_day"), "available"
    ).agg(F.count("*").alias("snapshots"))
    return sales.join(flag_counts, LISTING_DAY_KEY, "left").fillna(1, ["snapshots"])


def get_sales_and_stockouts(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per listing and `order_day` that has `units` or is `closed` (sold out in every snapshot)."""
    is_sold_out = F.col("available").eqNullSafe(0).alias("closed")
    snapshots = calendar.select(
        *LISTING_KEY, F.col("sales_day").alias("order_day"), is_sold_out
    )
    events = select_line_units(lines).unionByName(snapshots, allowMissingColumns=True)
    daily = aggregate_daily(
        events, LISTING_KEY, "order_day", units=F.sum, closed=F.bool_and
    ).fillna(False, ["closed"])
    return daily.filter(F.col("units").isNotNull() | F.col("closed"))


def _encode_snapshots(calendar: DataFrame, day_col: str) -> DataFrame:
    """Encode snapshots with a non-null flag as a sort key, `sighting`: time ascending, then flag sign descending."""
    flag = F.col("available")
    sort_key = F.unix_micros("created_at") * _FLAG_SIGN_COUNT - F.signum(flag).cast(
        "bigint"
    )
    return calendar.filter(flag.isNotNull()).select(
        *LISTING_KEY, F.col("sales_day").alias(day_col), sort_key.alias("sighting")
    )


def _decode_sold_out() -> Column:
    return (F.col("sighting") % _FLAG_SIGN_COUNT == 0).alias("sold_out")


def daily_states(calendar: DataFrame) -> DataFrame:
    """Return `sold_out` per listing and sales day from the latest non-null flag. Ties go to the lowest flag."""
    daily = aggregate_daily(
        _encode_snapshots(calendar, "sales_day"),
        LISTING_KEY,
        "sales_day",
        sighting=F.max,
    )
    return daily.select(*LISTING_KEY, "sales_day", _decode_sold_out())


def get_states_with_sales(calendar: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the daily states by `order_day` with the `units` ordered. Both facts are aggregated in one shuffle."""
    events = _encode_snapshots(calendar, "order_day").unionByName(
        select_line_units(lines), allowMissingColumns=True
    )
    daily = aggregate_daily(
        events, LISTING_KEY, "order_day", sighting=F.max, units=F.sum
    ).dropna(subset="sighting")
    return daily.select(
        *LISTING_DAY_KEY, _decode_sold_out(), or_zero("units").alias("units")
    )
