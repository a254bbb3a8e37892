"""Incrementally maintain sales, bookings and sales velocity from the order stream."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_HOUR, SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import epoch_week, utc_date
from sellby.functions.numeric import bigint_lit, or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.maintenance.orders import (
    update_block_index,
    find_newer_versions,
    read_matching_partitions,
)
from sellby.operators.demand import get_latest_versions, filter_order_window
from sellby.operators.rows import select_distinct
from sellby.sources.files import ControlFiles
from sellby.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema_of
from sellby.sources.sinks import claim_output
from sellby.sources.store import StoredTable
from sellby.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    run_foreach_batch,
    read_stream,
    run_streams,
)
from sellby.workspace import materialize, new_scratch_dir

LATE_SALE_HOURS = 24
WINDOW_LATENESS_HOURS = 2
WINDOW_DURATION = "3 hours"
SLIDE_DURATION = "1 hour"
LATE_LINES = "late_order_lines"

SEEN_SCHEMA = schema_of(line_id=BIGINT, loaded_at=TIMESTAMP, load_day=DATE)
SALES_SCHEMA = schema_of(
    sku=BIGINT,
    org=BIGINT,
    order_day=DATE,
    row_count=BIGINT,
    units=BIGINT,
    late_rows=BIGINT,
)
VERSIONS_SCHEMA = schema_of(
    line_id=BIGINT,
    sku=BIGINT,
    org=BIGINT,
    delivery_day=DATE,
    quantity=BIGINT,
    payment_mode=STRING,
    loaded_at=TIMESTAMP,
    load_day=DATE,
)
BOOKINGS_SCHEMA = schema_of(
    sku=BIGINT, org=BIGINT, delivery_day=DATE, open_lines=BIGINT, booking=BIGINT
)
WINDOWS_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    org=BIGINT,
    department=STRING,
    row_count=BIGINT,
    units=BIGINT,
    window_week=DATE,
)


def _load_delay_exceeds(hours: int) -> Column:
    return (
        F.unix_micros("loaded_at") - F.unix_micros("ordered_at")
        > hours * SECONDS_PER_HOUR * 1_000_000
    )


def _with_load_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("load_day", utc_date(F.unix_seconds("loaded_at")))


def absorb_sales(
    sales: StoredTable, seen: StoredTable, lines: DataFrame, batch: int
) -> None:
    """Deduplicate a micro-batch against previously seen rows and add it to the sales totals.

    A redelivered row keeps its original load time, so only the batch's load-day partitions are read.
    Totals are committed before rows are marked as seen, so a replay finds the same new rows.
    """
    seen_keys = seen.read(() if seen.is_empty else seen.partitions_of(lines)).distinct()
    is_late = _load_delay_exceeds(LATE_SALE_HOURS).alias("late")
    distinct_lines = select_distinct(
        lines, *SEEN_SCHEMA.names, *LISTING_DAY_KEY, "quantity", is_late
    )
    new_lines = distinct_lines.join(seen_keys, SEEN_SCHEMA.names, "left_anti")
    deltas = new_lines.select(
        *LISTING_DAY_KEY,
        bigint_lit(1).alias("row_count"),
        or_zero("quantity").alias("units"),
        F.col("late").cast("bigint").alias("late_rows"),
    )
    sales.add(deltas, LISTING_DAY_KEY, batch)
    seen.append(lines, batch)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales totals, deduplicating redelivered rows and accepting arbitrarily late data.

    One row per listing and order day. `late_rows` counts the rows loaded more than a day after they were ordered.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    sales = StoredTable(spark, f"{out_dir}/live_sales", SALES_SCHEMA, "order_day")
    seen = StoredTable(spark, f"{out_dir}/live_sales_seen", SEEN_SCHEMA, "load_day")
    paid_lines = filter_order_window(read_stream(spark, data_dir, "order_line", pace))
    lines = _with_load_day(paid_lines).select(
        *SEEN_SCHEMA.names, *LISTING_DAY_KEY, "quantity", "ordered_at"
    )
    run_foreach_batch(
        lines, partial(absorb_sales, sales, seen), out_dir, "live_sales", pace
    )
    return sales.read()


def absorb_bookings(
    bookings: StoredTable,
    known: StoredTable,
    due_from: date,
    lines: DataFrame,
    batch: int,
) -> None:
    """Add each newer version of a line to the bookings and retract the one it replaces. Other rows are dropped.

    Bookings are committed before versions, so a replay computes the same deltas.
    """

    def with_sign(version: Column, sign: int) -> Column:
        return F.struct(version.alias("line"), bigint_lit(sign).alias("sign"))

    key_columns = [*LISTING_KEY, "delivery_day"]
    new_versions = materialize(
        find_newer_versions(
            lines, get_latest_versions(read_matching_partitions(known, lines))
        )
    )
    signed_versions = F.array(
        with_sign(F.struct(*VERSIONS_SCHEMA.names), 1), with_sign(F.col("replaced"), -1)
    )
    changelog = new_versions.select(F.inline(signed_versions)).select("line.*", "sign")
    deltas = filter_order_window(changelog, due_from, by="delivery_day").select(
        *key_columns,
        F.col("sign").alias("open_lines"),
        (F.col("sign") * or_zero("quantity")).alias("booking"),
    )
    bookings.add(deltas, key_columns, batch, keep=F.col("open_lines") > 0)
    update_block_index(known, new_versions)
    known.append(new_versions, batch)


def _advance_due_day(spark: SparkSession, marker_dir: str, due_from: date) -> None:
    """Record the earliest delivery day being maintained. Earlier days go stale, so it can never move back."""
    files = ControlFiles(spark)
    latest = max(map(date.fromisoformat, files.names(marker_dir)), default=due_from)
    if due_from < latest:
        raise ValueError(
            f"bookings are current only from {latest}; use a new output folder to go back to {due_from}"
        )
    files.make_folder(f"{marker_dir}/{due_from}")


def stream_open_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the units due per delivery day from yesterday onward, applying corrections and cancellations.

    Each line uses its latest version by load time, regardless of arrival order. The row for a listing and day is
    deleted when its last open line is retracted.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    bookings = StoredTable(
        spark, f"{out_dir}/open_bookings", BOOKINGS_SCHEMA, "delivery_day"
    )
    known_versions = StoredTable(
        spark, f"{out_dir}/open_bookings_versions", VERSIONS_SCHEMA, "load_day"
    )
    due_from = as_of.day(-1)
    lines = _with_load_day(read_stream(spark, data_dir, "order_line", pace)).select(
        VERSIONS_SCHEMA.names
    )
    _advance_due_day(spark, f"{bookings.path}/due_from", due_from)
    run_foreach_batch(
        lines,
        partial(absorb_bookings, bookings, known_versions, due_from),
        out_dir,
        "open_bookings",
        pace,
    )
    return bookings.read().filter(F.col("delivery_day") >= F.lit(due_from))


def aggregate_sliding_windows(lines: DataFrame) -> DataFrame:
    """Count rows and sum units per org, department and sliding window. Accepts streaming or batch input."""
    return (
        lines.groupBy(
            F.window("ordered_at", WINDOW_DURATION, SLIDE_DURATION), "org", "department"
        )
        .agg(F.count("*").alias("row_count"), total("quantity").alias("units"))
        .select(
            F.col("window.start").alias("window_start"),
            "org",
            "department",
            "row_count",
            "units",
        )
    )


def store_windows(windows: StoredTable, changed: DataFrame, _batch: int) -> None:
    """Upsert the windows updated by a micro-batch. The totals are absolute, so replays are idempotent."""
    updates = changed.withColumn(
        "window_week", epoch_week(F.unix_seconds("window_start"))
    )
    windows.upsert(updates, ["window_start", "org", "department"])


def stream_demand_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sliding-window sales per org and department. Rows loaded too late go to a separate sink.

    The state holds one total per hour, org and department, regardless of order volume.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    windows = StoredTable(
        spark, f"{out_dir}/demand_windows", WINDOWS_SCHEMA, "window_week"
    )
    paid_lines = filter_order_window(read_stream(spark, data_dir, "order_line", pace))
    is_late = _load_delay_exceeds(WINDOW_LATENESS_HOURS)
    totals_writer = aggregate_sliding_windows(
        paid_lines.filter(~is_late)
    ).writeStream.outputMode("update")
    late_lines_writer = paid_lines.filter(is_late).writeStream.format("parquet")
    writers = {
        "demand_windows": totals_writer.foreachBatch(partial(store_windows, windows)),
        LATE_LINES: late_lines_writer.option(
            "path", claim_output(spark, out_dir, LATE_LINES)
        ),
    }
    run_streams(writers, out_dir, pace)
    return windows.read().drop("window_week")
