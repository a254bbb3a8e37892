"""Snapshot only the source rows that a daily run reads.

Live sources change while a job runs and are queried by several of its stages. A snapshot reduces the load on them,
gives all stages consistent inputs, and makes a past run exactly reproducible when a price needs auditing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.jobs.run import Run
from sellby.keys import STOCK_ITEM_KEY
from sellby.operators import catalog
from sellby.operators.availability import filter_recent_snapshots
from sellby.operators.demand import LONG_WINDOW_DAYS
from sellby.operators.rows import get_latest_rows
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.database import extract_orders
from sellby.sources.schemas import SOURCE_SCHEMAS
from sellby.sources.sinks import write_table
from sellby.sources.tables import Inputs
from sellby.workspace import run_in_parallel

# These tables hold no history, so they are copied in full.
CURRENT_STATE_TABLES = (
    "product",
    "warehouse_dim",
    "product_price",
    "inventory",
    "stock_batch",
    "stock_balance",
)


def land_inputs(run: Run) -> dict[str, DataFrame]:
    """Snapshot the sources to `run.out_dir` in the input directory layout, and return the tables by name."""
    tables = run.tables
    as_of = run.as_of
    rate_days = run.policy.expiry.run_rate_days
    tables.open(*SOURCE_SCHEMAS)
    extracts = {
        **{name: tables[name] for name in CURRENT_STATE_TABLES},
        "promotion": catalog.filter_recent_offers(tables["promotion"], as_of),
        "forecast": catalog.get_current_forecasts(tables["forecast"], as_of),
        "cost_history": catalog.get_latest_costs(tables["cost_history"]),
        "listing_history": filter_recent_snapshots(
            tables["listing_history"], as_of.day(-rate_days)
        ),
        "inbound_item": get_latest_rows(
            tables["inbound_item"], STOCK_ITEM_KEY, "rec_id"
        ),
    }
    writers = {
        name: partial(write_table, df, run.out_dir, f"{name}.parquet")
        for name, df in extracts.items()
    }
    writers["order_line"] = partial(
        extract_orders, tables, run.out_dir, as_of, max(rate_days, LONG_WINDOW_DAYS)
    )
    return dict(zip(writers, run_in_parallel(run.spark, *writers.values())))


def run_input_snapshot(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Snapshot the source rows that the daily run reads, and return the row count per table."""
    snapshots = land_inputs(Run.of(spark, data, out_dir, as_of, policy))
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in snapshots.items()
    ]
    return reduce(DataFrame.unionByName, counts)
