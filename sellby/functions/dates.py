"""Shelf-life and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, RunClock
from sellby.policy import TUE


def instant(epoch: int) -> Column:
    """Return a timestamp literal. Filters that compare a column with it support predicate pushdown."""
    return F.timestamp_seconds(F.lit(epoch))


def epoch_day(epoch: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.floor(epoch / SECONDS_PER_DAY)


def utc_date(epoch: Column) -> Column:
    return F.date_from_unix_date(epoch_day(epoch).cast("int"))


def wall_clock_seconds(
    timestamp: Column, time_zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    """Convert `timestamp` to wall-clock time in `time_zone`, as seconds since 1970.

    Spark reparses a column-valued time zone for every row. Zones in `common_zones` are parsed only once.
    """
    common_zone_cases = [
        F.when(time_zone == zone, F.from_utc_timestamp(timestamp, zone))
        for zone in common_zones
    ]
    return F.unix_seconds(
        F.coalesce(*common_zone_cases, F.from_utc_timestamp(timestamp, time_zone))
    )


def local_date(
    timestamp: Column, time_zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    return utc_date(wall_clock_seconds(timestamp, time_zone, common_zones))


def hour_of_day(seconds: Column) -> Column:
    """Extract the hour (0 to 23) from epoch or wall-clock seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)


def wall_clock_to_epoch(text: Column, time_zone: Column) -> Column:
    """Convert a local timestamp string in `time_zone`, such as '2022-07-30 12:59:00', to epoch seconds."""
    return F.concat(text, F.lit(" "), time_zone).cast("timestamp").cast("bigint")


def days_before(epoch: Column, days: Column) -> Column:
    """Subtract `days` from an expiry epoch to get the time at which a shelf-life limit is reached."""
    return epoch - days * SECONDS_PER_DAY


def local_expiry_date(expire_epoch: Column, time_zone: Column) -> Column:
    """Return the expiry date in the warehouse's time zone, or null if `expire_epoch` is 0 (no expiry)."""
    return F.when(
        expire_epoch != 0, local_date(F.timestamp_seconds(expire_epoch), time_zone)
    )


def last_ship_date(cutoff_epoch: Column, time_zone: Column) -> Column:
    """Return the last full local day before the shipping cutoff."""
    return local_date(F.timestamp_seconds(cutoff_epoch - SECONDS_PER_DAY), time_zone)


def days_left(cutoff_epoch: Column, as_of: RunClock) -> Column:
    """Count full 24-hour periods until the shipping cutoff."""
    return F.floor((cutoff_epoch - as_of.epoch) / SECONDS_PER_DAY)


def days_to_ship(cutoff_epoch: Column, as_of: RunClock) -> Column:
    """Count UTC calendar days until the shipping cutoff. This can exceed `days_left` by one."""
    return epoch_day(cutoff_epoch) - as_of.epoch // SECONDS_PER_DAY


def week_start(day: Column, weekday: Column | int) -> Column:
    """Return the latest `weekday` (Monday is 0) on or before `day`."""
    return F.date_sub(day, F.pmod(F.weekday(day) - weekday, F.lit(7)))


def forecast_week(day: Column) -> Column:
    """Return the first day of the planning week, which starts on Tuesday."""
    return week_start(day, TUE)


def epoch_week(epoch: Column) -> Column:
    """Return the start of the planning week containing the UTC date of `epoch`."""
    return forecast_week(utc_date(epoch))


def slot_timestamp(
    day: Column, day_offset: Column | int, time_of_day: Column
) -> Column:
    """Format an offer's start or end for the upload files, as a local timestamp string without a time zone."""
    return F.concat(F.date_add(day, day_offset).cast("string"), F.lit(" "), time_of_day)
