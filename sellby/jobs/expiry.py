"""Expiry-control job that writes the buyers' report, the price upload and the review table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.jobs.run import Run, backfill
from sellby.operators import offers
from sellby.plans.expiry import (
    EXPIRY_SOURCES,
    REPORT_SCHEMA,
    ExpiryPlan,
    build_alert_list,
)
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.csv_files import read_csv
from sellby.sources.sinks import (
    publish_review_table,
    write_stage_snapshot,
    write_upload_csv,
)
from sellby.sources.tables import Inputs
from sellby.workspace import run_in_parallel, materialize

REPORT_TABLE = "expiry_report"
UPLOAD_TABLE = "expiry_upload"
REVIEW = "expiry_review"


def _build_plan(run: Run) -> ExpiryPlan:
    run.tables.open(*EXPIRY_SOURCES)
    return ExpiryPlan(run.tables, run.as_of, run.policy.expiry)


def write_report(run: Run) -> DataFrame:
    """Write the expiry report and snapshots of the demand metrics that explain its alerts."""
    plan = _build_plan(run)
    plan.bookings, plan.sales_with_availability, plan.batches, _ = run_in_parallel(
        run.spark,
        lambda: write_stage_snapshot(plan.bookings, run.out_dir, "bookings"),
        lambda: write_stage_snapshot(
            plan.sales_with_availability, run.out_dir, "sales_with_availability"
        ),
        lambda: materialize(plan.batches),
        lambda: plan.crowded,
    )
    plan.rates = write_stage_snapshot(plan.run_rates, run.out_dir, "run_rates")
    return write_upload_csv(plan.report, run.out_dir, REPORT_TABLE)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the report that an expiry-control run wrote to `out_dir`."""
    return read_csv(spark, f"{out_dir}/{REPORT_TABLE}", REPORT_SCHEMA)


def write_upload(
    run: Run, report: DataFrame, window: tuple[str, str] | None = None
) -> DataFrame:
    upload = offers.expiry_upload(
        build_alert_list(report), run.as_of.run_date, run.policy.offers, window
    )
    return write_upload_csv(upload, run.out_dir, UPLOAD_TABLE)


def publish_review(
    run: Run, report: DataFrame, window: tuple[str, str] | None = None
) -> DataFrame:
    alerts = offers.build_expiry_offers(
        build_alert_list(report), run.as_of.run_date, run.policy.offers, window
    )
    return publish_review_table(
        alerts.drop("sales_org_id"), run.out_dir, REVIEW, run.as_of.run_date
    )


def run_expiry_control(run: Run, window: tuple[str, str] | None = None) -> DataFrame:
    """Write all expiry-control outputs, overwriting those of an earlier run, and return the report."""
    report = write_report(run)
    run_in_parallel(
        run.spark,
        partial(write_upload, run, report, window),
        partial(publish_review, run, report, window),
    )
    return report


def expiry_control_job(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    collapse_booking_days: bool = False,
) -> DataFrame:
    """Run expiry control and return the report of chilled batches that need a discount.

    Writes `expiry_report` and `expiry_upload` as CSV, the run date's partition of `expiry_review`, and the underlying
    demand metrics under `stages`. `collapse_booking_days` lists each batch once instead of once per booking day.
    """
    if collapse_booking_days:
        policy = policy.overridden({"expiry": {"collapse_booking_days": True}})
    return run_expiry_control(Run.of(spark, data, out_dir, as_of, policy))


def expiry_price_upload(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    window: tuple[str, str] | None = None,
) -> DataFrame:
    """Write only the special-price upload for at-risk batches, optionally overriding the offer window."""
    run = Run.of(spark, data, out_dir, as_of, policy)
    return write_upload(run, _build_plan(run).report, window)


def expiry_review_publish(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    day_offsets: tuple[int, ...] = (-1, 0, 0),
) -> DataFrame:
    """Publish the expiry alerts for several run dates in order and return the review table.

    `day_offsets` are relative to `as_of`. Republishing a date overwrites its partition rather than duplicating rows.
    """
    run = Run.of(spark, data, out_dir, as_of, policy)
    run.tables.open(*EXPIRY_SOURCES)
    return backfill(
        run, day_offsets, lambda day_run: _build_plan(day_run).report, publish_review
    )
