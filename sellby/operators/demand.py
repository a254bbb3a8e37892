"""Sales, bookings and run rates from the order fact table.

Order lines are the largest and most skewed input, so each operator aggregates them before any join.
Rows are not deduplicated: duplicates and all versions of a line are counted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.clock import RunClock
from sellby.functions.numeric import or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.operators.days import aggregate_daily
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import (
    all_of,
    select_distinct,
    keep_positive,
    get_latest_rows,
)
from sellby.policy import Assortment

PAID = "F"
SHORT_WINDOW_DAYS = 2
LONG_WINDOW_DAYS = 4


def is_paid() -> Column:
    return F.col("payment_mode") == PAID


def filter_order_window(
    lines: DataFrame,
    first: date | None = None,
    last: date | None = None,
    *,
    by: str = "order_day",
    scope: Assortment | None = None,
) -> DataFrame:
    """Keep paid lines dated `first` to `last` inclusive, optionally in an assortment's departments and storage type."""
    conditions = [is_paid()]
    if first is not None:
        conditions.append(F.col(by) >= F.lit(first))
    if last is not None:
        conditions.append(F.col(by) <= F.lit(last))
    if scope is not None and scope.departments is not None:
        conditions.append(F.col("department").isin(*scope.departments))
    if scope is not None and scope.storage_type is not None:
        conditions.append(F.col("storage_type") == scope.storage_type)
    return lines.filter(all_of(conditions))


def filter_purchases(
    lines: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep paid lines with a positive quantity, excluding returns and null quantities."""
    return keep_positive(filter_order_window(lines, first, last), "quantity")


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Deduplicate to the most recently loaded row per line, for results that must count each line once."""
    return get_latest_rows(lines, ["line_id"], "loaded_at")


def get_first_order_day(lines: DataFrame) -> date | None:
    """Return the date of the earliest paid order."""
    return filter_order_window(lines).agg(F.min("order_day")).first()[0]


def get_history_range(
    lines: DataFrame, last: date, max_days: int | None = None
) -> tuple[date, date]:
    """Return the first and last day of the order history up to `last`, optionally limited to the latest `max_days`."""
    first = min(get_first_order_day(lines) or last, last)
    return (
        first if max_days is None else max(first, last - timedelta(days=max_days - 1))
    ), last


def select_line_units(lines: DataFrame) -> DataFrame:
    """Select each line's listing key, order day and `units`, treating null quantities as 0."""
    return lines.select(*LISTING_DAY_KEY, or_zero("quantity").alias("units"))


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum `units` per listing and order day, treating null quantities as 0."""
    return aggregate_daily(
        select_line_units(lines), LISTING_KEY, "order_day", units=F.sum
    )


def daily_sales(
    lines: DataFrame, as_of: RunClock, scope: Assortment, lookback_days: int
) -> DataFrame:
    """Sum daily `units` per listing over the lookback window and pre-order days. Excludes today, a partial day."""
    recent = filter_order_window(lines, as_of.day(-lookback_days), scope=scope)
    excluding_today = recent.filter(F.col("order_day") != F.lit(as_of.day()))
    return excluding_today.groupBy(LISTING_DAY_KEY).agg(
        F.sum("quantity").alias("units")
    )


def daily_bookings(lines: DataFrame, as_of: RunClock, scope: Assortment) -> DataFrame:
    """Sum units ordered from yesterday onward, per listing and order day."""
    booked_lines = filter_order_window(lines, as_of.day(-1), scope=scope)
    return booked_lines.groupBy(LISTING_DAY_KEY).agg(F.sum("quantity").alias("booking"))


def collapse_booking_days(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings to one row per listing, with a null `order_day`."""
    return bookings.groupBy(LISTING_KEY).agg(
        F.lit(None).cast("date").alias("order_day"), total("booking").alias("booking")
    )


def _get_due_lines(lines: DataFrame, as_of: RunClock) -> DataFrame:
    due_lines = filter_order_window(lines, as_of.day(-1), by="delivery_day")
    return due_lines.select(*LISTING_KEY, F.col("quantity").alias("booking"))


def delivery_bookings(lines: DataFrame, as_of: RunClock) -> DataFrame:
    """Sum units due for delivery from yesterday onward, per listing."""
    return (
        _get_due_lines(lines, as_of)
        .groupBy(LISTING_KEY)
        .agg(F.sum("booking").alias("booking"))
    )


def aggregate_bookings_and_sales(
    lines: DataFrame, as_of: RunClock, lookback_days: int, *measures: Column
) -> DataFrame:
    """Compute each listing's delivery `booking` and its sales `measures` over the lookback window in one shuffle.

    Sold and due lines are scanned separately, so each scan can skip files outside its own date range.
    """
    sold_lines = filter_order_window(lines, *as_of.history(lookback_days)).select(
        *LISTING_DAY_KEY, "quantity"
    )
    combined = sold_lines.unionByName(
        _get_due_lines(lines, as_of), allowMissingColumns=True
    )
    return combined.groupBy(LISTING_KEY).agg(
        F.sum("booking").alias("booking"), *measures
    )


def trailing_aggregates(as_of: RunClock) -> list[Column]:
    """Build unit and purchase-day aggregates for both windows. All are null if the short window has no sales."""
    days_ago = F.datediff(F.lit(as_of.day()), "order_day")
    # Summing one flag per day avoids the second shuffle that a distinct count would need.
    day_flags = [
        F.max((days_ago == days).cast("bigint"))
        for days in range(1, LONG_WINDOW_DAYS + 1)
    ]
    has_recent_sales = sum(day_flags[:SHORT_WINDOW_DAYS]) > 0
    measures = []
    for days in (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS):
        measures.append(
            F.when(has_recent_sales, total("quantity", where=days_ago <= days)).alias(
                f"units_{days}d"
            )
        )
        measures.append(
            F.when(has_recent_sales, sum(day_flags[:days])).alias(f"days_{days}d")
        )
    return measures


def trailing_sales(lines: DataFrame, as_of: RunClock) -> DataFrame:
    """Compute the trailing aggregates for listings with sales in the short window."""
    recent = filter_order_window(lines, *as_of.history(LONG_WINDOW_DAYS))
    return keep_positive(
        recent.groupBy(LISTING_KEY).agg(*trailing_aggregates(as_of)),
        f"days_{SHORT_WINDOW_DAYS}d",
    )


def fill_missing_demand(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in unit `columns` with 0. Purchase-day counts stay null, as no rate can be derived without orders."""
    return df.fillna(0, list(columns))


def drop_stockout_days(sales: DataFrame) -> DataFrame:
    """Drop days that started sold out, since they understate demand. Days with unknown availability are kept."""
    return sales.filter(~F.col("available").eqNullSafe(0))


def demand_observations(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter daily sales to listings with sellable stock in at least one warehouse."""
    return sales.join(
        select_distinct(keep_positive(stock, "available_qty"), *LISTING_KEY),
        LISTING_KEY,
        "left_semi",
    )


def run_rate(observations: DataFrame) -> DataFrame:
    """Compute mean units per listing over days with orders, weighted by each day's `snapshots` count."""
    weight, units = F.col("snapshots"), F.col("units")
    total_weight = total(weight, where=units.isNotNull())
    return observations.groupBy(LISTING_KEY).agg(
        total_weight.alias("observations"),
        F.try_divide(F.sum(units * weight), total_weight).alias("run_rate"),
    )


def attach_bookings(stock: DataFrame, bookings: DataFrame) -> DataFrame:
    """Left join stock to bookings on the listing key, fanning out to one row per booking day."""
    joined = join_lookup(
        stock,
        bookings.withColumnRenamed("order_day", "booking_day"),
        LISTING_KEY,
        "left",
    )
    return fill_missing_demand(joined, "booking")


def attach_demand(stock: DataFrame, rates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add run rates and bookings to all stock rows. Sold-out listings are kept with a null rate."""
    return attach_bookings(
        stock,
        bookings.join(rates.select(*LISTING_KEY, "run_rate"), LISTING_KEY, "full"),
    )
