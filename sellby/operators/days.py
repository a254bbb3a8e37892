"""Daily aggregation of fact tables with many rows per key and day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.clock import DAYS_PER_WEEK


def aggregate_daily(
    events: DataFrame,
    keys: Sequence[str],
    day_col: str,
    **aggregates: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate the named columns per key and day, e.g. `units=F.sum`. Days with only null aggregates are dropped.

    Seven days are packed into one row for the shuffle. This shuffles fewer rows and co-locates a key's days,
    which improves downstream partial aggregation by key. Hot keys still benefit from map-side aggregation.
    """
    day_offset = F.col("_place")
    daily_structs = [
        F.struct(
            *(
                agg_func(F.when(day_offset == offset, F.col(name))).alias(name)
                for name, agg_func in aggregates.items()
            )
        )
        for offset in range(DAYS_PER_WEEK)
    ]
    return (
        events.withColumn("_place", F.pmod(F.unix_date(day_col), F.lit(DAYS_PER_WEEK)))
        .groupBy(*keys, F.date_sub(day_col, day_offset).alias("_first_day"))
        .agg(F.array(*daily_structs).alias("_days"))
        .select(*keys, "_first_day", F.posexplode("_days").alias("_place", "_values"))
        .select(*keys, F.date_add("_first_day", day_offset).alias(day_col), "_values.*")
        .dropna(how="all", subset=list(aggregates))
    )
