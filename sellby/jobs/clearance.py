"""Clearance job that writes the daily markdowns to a result file and a review table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.jobs.run import Run, backfill
from sellby.plans.clearance import CLEARANCE_SOURCES, RESULT_SCHEMA, ClearancePlan
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.csv_files import read_csv
from sellby.sources.sinks import publish_review_table, write_upload_csv
from sellby.sources.tables import Inputs
from sellby.workspace import run_in_parallel, materialize

RESULT_TABLE = "clearance_result"
REVIEW_TABLE = "clearance_review"
AUDIT_TABLE = "clearance_audit"

REVIEW_COLUMNS = [
    "sku",
    "warehouse_id",
    "org",
    "expire_epoch",
    "sku_name",
    "days_to_ship",
    "available_qty",
    "daily_rate",
    "units_2d",
    "units_4d",
    "days_2d",
    "days_4d",
    "qty_to_clear",
    "gross_margin",
    "reported_sell_through",
    "discount",
    "promo_price",
    "shelf_price",
    "markdown_margin",
    "price_class",
]

# Result columns plus the inputs used to compute them.
AUDIT_COLUMNS = [
    "run_date",
    "sku",
    "warehouse_id",
    "org",
    "inventory_id",
    "expire_epoch",
    "sku_name",
    "segment",
    "category_num",
    "storage_type",
    "storage_class",
    "shelf_life",
    "reminder_days",
    "outbound_days",
    "expiry_date",
    "days_to_ship",
    "quantity",
    "available_qty",
    "booking",
    "qty_to_clear",
    "sold_this_week",
    "sold_last_week",
    "daily_rate",
    "units_2d",
    "units_4d",
    "days_2d",
    "days_4d",
    "price_code",
    "base_price",
    "cost",
    "avg_cost",
    "effective_cost",
    "gross_margin",
    "reported_sell_through",
    "discount",
    "promo_price",
    "shelf_price",
    "markdown_margin",
    "floor_price",
    "price_class",
    "price_priority",
]

# Constraints that every computed result row satisfies and that must still hold after manual edits.
OFFER_CONSTRAINTS = (
    "sku IS NOT NULL AND org IS NOT NULL",
    "discount BETWEEN 0 AND 100",
    "qty_to_clear > 0",
    "floor_price IS NOT NULL",
    "price_priority IN ('Y', 'N')",
)


class InvalidResultError(ValueError):
    """Raised when a row in a saved clearance result violates an offer constraint."""


def recommend(run: Run, keep_workings: bool = False) -> DataFrame:
    """Compute the daily markdowns with the result and review columns, and optionally the audit columns."""
    recommendations = ClearancePlan(
        run.tables, run.as_of, run.policy.clearance
    ).recommendations
    columns = (
        RESULT_SCHEMA.names + REVIEW_COLUMNS + (AUDIT_COLUMNS if keep_workings else [])
    )
    return recommendations.select(*dict.fromkeys(columns))


def write_result(run: Run, recommendations: DataFrame) -> DataFrame:
    return write_upload_csv(
        recommendations.select(RESULT_SCHEMA.names), run.out_dir, RESULT_TABLE
    )


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read and validate the clearance result saved in `out_dir`, including any manual edits.

    Raises `InvalidResultError` if a row violates an offer constraint, before any upload is overwritten. The files
    are parsed once, so all uploads use the validated rows.
    """
    result_df = materialize(read_csv(spark, f"{out_dir}/{RESULT_TABLE}", RESULT_SCHEMA))
    violated_rule = F.coalesce(
        *(F.when(F.expr(f"({rule}) IS NOT TRUE"), rule) for rule in OFFER_CONSTRAINTS)
    )
    invalid_row = (
        result_df.withColumn("rule", violated_rule).dropna(subset="rule").first()
    )
    if invalid_row:
        raise InvalidResultError(
            f"{out_dir}/{RESULT_TABLE}: sku {invalid_row.sku} in org {invalid_row.org} breaks '{invalid_row.rule}'"
        )
    return result_df


def publish_review(run: Run, recommendations: DataFrame) -> DataFrame:
    return publish_review_table(
        recommendations.select(REVIEW_COLUMNS),
        run.out_dir,
        REVIEW_TABLE,
        run.as_of.run_date,
    )


def write_audit(run: Run, workings: DataFrame) -> DataFrame:
    return write_upload_csv(workings.select(AUDIT_COLUMNS), run.out_dir, AUDIT_TABLE)


def _write_outputs(run: Run, keep_workings: bool) -> dict[str, DataFrame]:
    """Write each output and read it back. The markdowns are materialized once to keep the outputs consistent."""
    writers = {RESULT_TABLE: write_result, REVIEW_TABLE: publish_review} | (
        {AUDIT_TABLE: write_audit} if keep_workings else {}
    )
    recommendations = materialize(recommend(run, keep_workings))
    output_dfs = run_in_parallel(
        run.spark,
        *(partial(writer, run, recommendations) for writer in writers.values()),
    )
    return dict(zip(writers, output_dfs))


def run_clearance(run: Run, keep_workings: bool = False) -> DataFrame:
    """Write the clearance result and review table, overwriting an earlier run's output, and return the result.

    `keep_workings` also writes `clearance_audit`, with the costs, price codes and plans used for each markdown.
    """
    return _write_outputs(run, keep_workings)[RESULT_TABLE]


def clearance_markdown_job(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run clearance and return discount, prices and priority for every batch to mark down.

    Writes the `clearance_result` CSV, which feeds the regional uploads, and the run date's partition of
    `clearance_review`. A `price_class` of 'change' flags a price below the SKU's floor price.
    """
    return run_clearance(Run.of(spark, data, out_dir, as_of, policy))


def clearance_audit_snapshot(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run clearance and also save the raw costs, price code and planning inputs for every markdown.

    Writes `clearance_audit` as CSV alongside the other outputs, overwriting any earlier version, and reads it back.
    It has one row per result row, with the exact plan and cost used to price that row.
    """
    return _write_outputs(
        Run.of(spark, data, out_dir, as_of, policy), keep_workings=True
    )[AUDIT_TABLE]


def clearance_review_publish(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    day_offsets: tuple[int, ...] = (-1, 0, 0),
) -> DataFrame:
    """Publish the markdowns for several run dates in order, and return the review table.

    `day_offsets` are relative to `as_of`. Republishing a date overwrites its rows without creating duplicates.
    """
    run = Run.of(spark, data, out_dir, as_of, policy)
    run.tables.open(*CLEARANCE_SOURCES)
    return backfill(run, day_offsets, recommend, publish_review)
