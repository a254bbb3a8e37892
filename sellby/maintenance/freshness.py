"""Freshness checks for the daily and weekly source loads that a run depends on.

A late load raises no error. Without this week's forecast nothing is marked down, without recent orders every
markdown ends, and without yesterday's offers every markdown falls back to its initial discount.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import forecast_week, utc_date
from sellby.functions.numeric import total
from sellby.sources.tables import Inputs, Tables

FRESH = "fresh"
LOOK_BACK_DAYS = 28
# A load below this fraction of the median row count is probably incomplete.
LOW_VOLUME_RATIO = 0.5


def check_load_volume(df: DataFrame, load_day: Column, due_day: Column) -> DataFrame:
    """Return one row comparing the row count for `due_day` with the median load of the previous four weeks."""
    day = F.col("day")
    count = F.col("count")
    due_rows = F.col("due_rows")
    verdict = F.when(due_rows == 0, "missing").when(
        due_rows < F.col("usual_rows") * LOW_VOLUME_RATIO, "thin"
    )
    return (
        df.filter(load_day.between(F.date_sub(due_day, LOOK_BACK_DAYS), due_day))
        .groupBy(load_day.alias("day"))
        .count()
        .agg(
            due_day.alias("due_day"),
            F.max(day).alias("newest_day"),
            total(count, where=day == due_day).alias("due_rows"),
            F.median(F.when(day < due_day, count)).alias("usual_rows"),
        )
        .withColumn("verdict", verdict.otherwise(FRESH))
    )


def source_freshness(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Classify the latest required load of each history table as `fresh`, `thin` (low volume) or `missing`.

    Returns one row per table. `due_day` is yesterday, or the start of the planning week for the forecast.
    `newest_day` is the latest day with rows in the four weeks up to `due_day`.
    """
    yesterday = F.lit(as_of.day(-1))
    expected_loads = {
        "order_line": (F.col("order_day"), yesterday),
        "listing_history": (F.col("day"), yesterday),
        "cost_history": (F.col("day"), yesterday),
        "promotion": (utc_date(F.col("start_epoch")), yesterday),
        "inbound_item": (utc_date(F.col("received_epoch")), yesterday),
        "forecast": (F.col("week_start"), forecast_week(F.lit(as_of.run_date))),
    }
    results = [
        check_load_volume(df, *expected_loads[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in zip(
            expected_loads, Tables.of(spark, data).open(*expected_loads)
        )
    ]
    return reduce(DataFrame.unionByName, results)
