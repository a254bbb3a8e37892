"""Joins on time ranges.

Time is split into bins that become part of the join key. This spreads a hot key across tasks and avoids
comparing rows that are far apart. When many periods of one key overlap, even the matching pairs are too
numerous, so period sums are computed from running totals instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, DAYS_PER_WEEK
from sellby.functions.dates import epoch_day
from sellby.operators.lookups import broadcast_if_small, join_lookup
from sellby.operators.rows import repartition_across_cores
from sellby.operators.running import SlicedWindow, add_running_totals
from sellby.workspace import materialize

# Periods from half an hour to twelve days, which covers nearly all offers, use bins of 2^16 seconds. Other
# bin sizes scale up or down by factors of 2^9, and each handles periods of 1/32 to 16 times its length.
_BASE_BIN_BITS = 16
_BIN_BITS_STEP = 9
_MAX_BASE_PERIOD_BITS = 20
_AS_OF_BIN_DAYS = 7

# A key is considered skewed if more than this many of its periods fall in one bin.
SKEW_THRESHOLD = 32
_SALT_BUCKETS = 16


def _bin_bits(start: Column, end: Column) -> Column:
    steps = F.ceil(
        (F.log2(end.cast("double") - start) - _MAX_BASE_PERIOD_BITS) / _BIN_BITS_STEP
    )
    return F.greatest(_BASE_BIN_BITS + steps * _BIN_BITS_STEP, F.lit(0)).cast("int")


def _bin_index(instant: Column) -> Column:
    return F.call_function("shiftright", instant, F.col("_bits"))


def _explode_into_bins(periods: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each period into one row per `_bin` it overlaps. The bin size is 2^`_bits`."""
    with_bin_bits = periods.filter(start < end).withColumn(
        "_bits", _bin_bits(start, end)
    )
    return with_bin_bits.withColumn(
        "_bin", F.explode(F.sequence(_bin_index(start), _bin_index(end - 1)))
    )


def range_join(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    at: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    """Join events to periods on `keys` where `start <= at < end`. All three must be integers.

    Bin size scales with period length, so short periods do not concentrate in one bin and an open-ended
    period does not explode into millions. Each event is replicated once per bin size in use.
    """
    distinct_bin_bits = (
        periods.filter(start < end).agg(F.collect_set(_bin_bits(start, end))).scalar()
    )
    return (
        events.withColumn("_sizes", distinct_bin_bits)
        .withColumn("_bits", F.explode("_sizes"))
        .withColumn("_bin", _bin_index(at))
        .join(_explode_into_bins(periods, start, end), [*keys, "_bits", "_bin"])
        .filter((start <= at) & (at < end))
        .drop("_sizes", "_bits", "_bin")
    )


def crowded_keys(
    periods: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame | None:
    """Return the skewed keys, which have more than `crowd` periods in one `range_join` bin, or None if none do."""
    skewed_bins = (
        _explode_into_bins(periods, start, end)
        .groupBy(*keys, "_bits", "_bin")
        .count()
        .filter(F.col("count") > crowd)
    )
    return (
        None
        if skewed_bins.isEmpty()
        else broadcast_if_small(materialize(skewed_bins.select(*keys).distinct()))
    )


def sum_over_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    at: Column,
    start: Column,
    end: Column,
    **values: Column,
) -> DataFrame:
    """Add each value's sum over the events in a period, and its sum before the period as `<name>_before`.

    To avoid a join, events and period boundaries are unioned into one epoch-second timeline per key. Each sum is the
    running total at the end minus that at the start. `periods` must be distinct; empty periods are dropped.
    """
    boundaries = periods.filter(start < end).select(
        *keys,
        F.struct(*periods.columns).alias("_period"),
        F.explode(F.array(start, end)).alias("_at"),
    )
    totals_per_second = events.groupBy(*keys, at.alias("_at")).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    boundaries_first = SlicedWindow(
        keys,
        ["_at", F.asc_nulls_last("_period")],
        F.floor(F.col("_at") / SECONDS_PER_HOUR),
    )
    timeline = boundaries.unionByName(totals_per_second, allowMissingColumns=True)
    running_totals = add_running_totals(
        timeline, boundaries_first, **{name: F.col(name) for name in values}
    )
    agg_exprs = []
    for name in values:
        total_before = F.min_by(name, "_at")
        agg_exprs += [
            (F.max_by(name, "_at") - total_before).alias(name),
            total_before.alias(f"{name}_before"),
        ]
    return (
        running_totals.dropna(subset="_period")
        .groupBy("_period")
        .agg(*agg_exprs)
        .select("_period.*", "*")
        .drop("_period")
    )


def find_overlapping_pairs(
    periods: DataFrame,
    key: str,
    id_col: str,
    start: str,
    end: str,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return each pair of overlapping periods within a key, as the structs `earlier` and `later`.

    Two periods overlap if and only if the later one starts while the earlier one is active. A skewed key can produce
    many pairs from few rows, so its starts are salted and its periods are replicated to every salt bucket.
    """
    period_struct = F.struct(*periods.columns)
    earlier = F.col("earlier")
    later = F.col("later")
    salt_buckets = F.lit(1)
    valid_periods = periods.filter(F.col(start) < F.col(end))
    skewed_keys = crowded_keys(valid_periods, [key], F.col(start), F.col(end), crowd)
    if skewed_keys is not None:
        flagged = join_lookup(
            valid_periods,
            skewed_keys.withColumn("_shares", F.lit(_SALT_BUCKETS)),
            [key],
            "left",
        )
        valid_periods = repartition_across_cores(flagged)
        salt_buckets = F.coalesce("_shares", salt_buckets)
    salted = valid_periods.select(
        key,
        F.pmod(F.hash(id_col), salt_buckets).alias("_share"),
        period_struct.alias("later"),
    )
    replicated = valid_periods.select(
        key,
        F.explode(F.sequence(F.lit(0), salt_buckets - 1)).alias("_share"),
        period_struct.alias("earlier"),
    )
    pairs = range_join(
        salted, replicated, [key, "_share"], later[start], earlier[start], earlier[end]
    )
    return pairs.filter(
        (earlier[start] < later[start]) | (earlier[id_col] < later[id_col])
    ).drop("_share")


def _split_by_day(
    periods: DataFrame, start: Column, end: Column, days: DataFrame
) -> DataFrame:
    """Split periods into a [`since`, `until`) segment per UTC `day`. Those spanning over a week keep only `days`."""
    first = epoch_day(start)
    last = epoch_day(end - 1)
    day = F.col("day")
    requested_days = F.filter("_days", lambda candidate: candidate.between(first, last))
    return (
        periods.filter(start < end)
        .withColumn("_days", days.agg(F.collect_set("day")).scalar())
        .withColumn(
            "day",
            F.explode(
                F.when(last - first < DAYS_PER_WEEK, F.sequence(first, last)).otherwise(
                    requested_days
                )
            ),
        )
        .withColumns(
            {
                "since": F.greatest(start, day * SECONDS_PER_DAY),
                "until": F.least(end, (day + 1) * SECONDS_PER_DAY),
            }
        )
        .drop("_days")
    )


def flatten_periods_by_max(
    periods: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    value_col: str,
    days: DataFrame,
) -> DataFrame:
    """Flatten epoch-second periods into [`since`, `until`) segments holding the maximum active `value_col`.

    A key's segments are disjoint and each lies within one UTC `day`, so an event joined on key and day falls in at
    most one. They cover every epoch day in the `day` column of `days`. Periods with equal values are first trimmed
    to be disjoint, so however many overlap, an instant falls in at most one period per distinct value.
    """
    since = F.col("since")
    until = F.col("until")
    partition_cols = [*keys, "day"]
    # Each window partition below holds at most one row per second of its day.
    prior_window = (
        Window.partitionBy(*partition_cols, value_col)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_window = Window.partitionBy(*partition_cols).orderBy("since")
    segments = materialize(
        _split_by_day(periods.dropna(subset=value_col), start, end, days)
        .groupBy(*partition_cols, value_col, "since")
        .agg(F.max(until).alias("until"))
        .withColumn("since", F.greatest(since, F.max(until).over(prior_window)))
        .filter(since < until)
    )
    boundaries = segments.select(
        *partition_cols, F.explode(F.array(since, until)).alias("_at")
    ).distinct()
    active_values = range_join(
        boundaries, segments, partition_cols, F.col("_at"), since, until
    ).select(*boundaries.columns, value_col)
    return (
        active_values.unionByName(boundaries, allowMissingColumns=True)
        .groupBy(*partition_cols, F.col("_at").alias("since"))
        .agg(F.max(value_col).alias(value_col))
        .withColumn(
            "_changes", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(day_window))
        )
        .filter("_changes")
        .select(
            *partition_cols,
            "since",
            F.lead(since).over(day_window).alias("until"),
            value_col,
        )
        .dropna(subset=value_col)
    )


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    day_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Left join each event to its key's latest `history` row as of `day_col`. Unmatched events get nulls.

    `history` must have one row per key and date. Each row is replicated for the weeks in which it is current, within
    the events' date range, so an event is compared with at most one week of history.
    """
    event_range = events.agg(
        F.struct(F.min(day_col).alias("first"), F.max(day_col).alias("last"))
    ).scalar()
    next_valid_from = F.lead(valid_from_col).over(
        Window.partitionBy(*keys).orderBy(valid_from_col)
    )
    first, last = F.col("_first"), F.col("_last")

    def to_week_bin(date: Column) -> Column:
        return F.floor(F.unix_date(date) / _AS_OF_BIN_DAYS)

    history_keys = {key: f"_history_{key}" for key in keys}
    binned = (
        history.withColumn("_span", event_range)
        .withColumn("_first", F.greatest(valid_from_col, "_span.first"))
        .withColumn("_last", F.least(F.date_sub(next_valid_from, 1), "_span.last"))
        .filter(first <= last)
        .withColumn(
            "_week", F.explode(F.sequence(to_week_bin(first), to_week_bin(last)))
        )
        .withColumnsRenamed(history_keys)
    )
    join_conditions = [
        F.col(key) == F.col(history_key) for key, history_key in history_keys.items()
    ]
    join_conditions += [
        to_week_bin(F.col(day_col)) == F.col("_week"),
        F.col(day_col).between(first, last),
    ]
    return events.join(binned, join_conditions, "left").drop(
        "_span", "_first", "_last", "_week", *history_keys.values()
    )
