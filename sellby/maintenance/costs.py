"""Cost history as an SCD Type 2 table, with one row per period of unchanged cost."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sellby.clock import SNAPSHOT_CLOCK, DAYS_PER_WEEK, RunClock
from sellby.functions.dates import forecast_week
from sellby.keys import STOCK_ITEM_KEY
from sellby.sources.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of
from sellby.sources.store import StoredTable
from sellby.sources.tables import Inputs, read_table
from sellby.workspace import materialize, new_scratch_dir

OPEN = "open"
RECENT_DAYS = 3

# The table is partitioned by `closed_in`, the week a period ended, so merging new days rewrites only open periods.
# `days` lists the period's snapshot dates so that a late-arriving row can split it.
PERIOD_SCHEMA = schema_of(
    sku=BIGINT,
    warehouse_id=BIGINT,
    valid_from=DATE,
    valid_to=DATE,
    avg_cost=DOUBLE,
    snapshot_days=BIGINT,
    days=ArrayType(DATE),
    closed_in=STRING,
)


def daily_costs(cost_history: DataFrame) -> DataFrame:
    """Return the maximum cost per item and day."""
    return (
        cost_history.dropna(subset="avg_cost")
        .groupBy(*STOCK_ITEM_KEY, "day")
        .agg(F.max("avg_cost").alias("avg_cost"))
    )


def collapse_into_periods(costs: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots of equal cost into periods. A window partition has at most one row per day."""
    item_window = Window.partitionBy(STOCK_ITEM_KEY).orderBy("day")
    return (
        costs.withColumn(
            "changed",
            ~F.col("avg_cost").eqNullSafe(F.lag("avg_cost").over(item_window)),
        )
        .withColumn("period", F.count_if("changed").over(item_window))
        .groupBy(*STOCK_ITEM_KEY, "period")
        .agg(
            F.min("day").alias("valid_from"),
            F.max("avg_cost").alias("avg_cost"),
            F.count("*").alias("snapshot_days"),
            F.sort_array(F.collect_list("day")).alias("days"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(STOCK_ITEM_KEY).orderBy("valid_from")
            ),
        )
        .drop("period")
    )


def _affected_periods(table: StoredTable, new_costs: DataFrame) -> DataFrame:
    """Return the stored periods that are open or end on or after their item's earliest day in `new_costs`."""
    if table.is_empty:
        return table.read()
    earliest_days = materialize(
        new_costs.groupBy(STOCK_ITEM_KEY).agg(F.min("day").alias("earliest"))
    )
    partition_cutoff = str(
        (earliest_days.agg(F.min("earliest")).first()[0] or date.max)
        - timedelta(days=DAYS_PER_WEEK)
    )
    recent_periods = table.read(
        [
            closed_in
            for closed_in in table.partitions
            if closed_in == OPEN or closed_in > partition_cutoff
        ]
    )
    is_affected = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("earliest"))
    return materialize(
        recent_periods.join(earliest_days, STOCK_ITEM_KEY).filter(is_affected)
    )


def merge_cost_snapshots(
    snapshots: DataFrame, out_dir: str, before: date | None = None
) -> StoredTable:
    """Merge cost snapshots, optionally only those earlier than `before`, into the stored periods.

    Snapshots may arrive out of order or be replayed. Each item's periods are recomputed from the one containing its
    earliest incoming snapshot, so the table always matches a full rebuild from all merged snapshots.
    """
    table = StoredTable(
        snapshots.sparkSession, f"{out_dir}/cost_periods", PERIOD_SCHEMA, "closed_in"
    )
    new_costs = snapshots.select(*STOCK_ITEM_KEY, "day", "avg_cost").dropna(
        subset="avg_cost"
    )
    if before is not None:
        new_costs = new_costs.filter(F.col("day") < F.lit(before))
    affected = _affected_periods(table, new_costs)
    affected_partitions = table.partitions_of(affected)
    stored_costs = affected.select(
        *STOCK_ITEM_KEY, F.explode("days").alias("day"), "avg_cost"
    )
    closed_in = F.coalesce(forecast_week(F.col("valid_to")).cast("string"), F.lit(OPEN))
    periods = collapse_into_periods(
        daily_costs(new_costs.unionByName(stored_costs))
    ).withColumn("closed_in", closed_in)
    unchanged = table.read(affected_partitions).join(
        affected, [*STOCK_ITEM_KEY, "valid_from"], "left_anti"
    )
    table.replace(affected_partitions, unchanged.unionByName(periods))
    return table


def cost_history_periods(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Backfill periods from the older cost history, merge in the last few days, and return all periods.

    A period lasts while an item's daily cost stays the same. `valid_to` is the first day of the next period, or null
    for the current one, and `snapshot_days` counts the days on which the cost was recorded.
    """
    cost_history = read_table(spark, data, "cost_history")
    out_dir = out_dir or new_scratch_dir(spark, "tables")
    cutoff_date = as_of.day(-RECENT_DAYS)
    merge_cost_snapshots(cost_history, out_dir, before=cutoff_date)
    recent_snapshots = cost_history.filter(F.col("day") >= F.lit(cutoff_date))
    return (
        merge_cost_snapshots(recent_snapshots, out_dir).read().drop("days", "closed_in")
    )
