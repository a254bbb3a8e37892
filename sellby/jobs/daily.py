"""Resumable daily job that runs expiry control, clearance and all regional uploads."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import total
from sellby.jobs import clearance, expiry, uploads
from sellby.jobs.run import Run
from sellby.operators import offers
from sellby.plans.clearance import CLEARANCE_SOURCES, RESULT_SCHEMA
from sellby.plans.expiry import EXPIRY_SOURCES, REPORT_SCHEMA
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.csv_files import read_csv
from sellby.sources.files import ControlFiles
from sellby.sources.sinks import review_partition_path
from sellby.sources.tables import Inputs
from sellby.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
ALL_REGIONS = "ALL"


class InputsChangedError(ValueError):
    """Raised when a run is resumed with different sources or lists than it started with."""


def _marker_path(run: Run, output: str) -> str:
    return f"{run.out_dir}/{output}/{FINISHED_MARKER}"


def _clear_finished_marker(run: Run, output: str) -> None:
    """Mark `output` as unfinished by emptying its marker file."""
    files = ControlFiles(run.spark)
    if files.is_file(_marker_path(run, output)):
        files.write(_marker_path(run, output), "")


def _write_if_stale(
    run: Run, output: str, made_from: str, write: Callable[[], object]
) -> str:
    """Write `output` unless it is up to date, and return its version id.

    The marker file is written last and records the upstream version, `made_from`. An output is therefore
    rewritten if it is incomplete, belongs to another run, or derives from an output that has been rewritten.
    """
    files = ControlFiles(run.spark)
    marker_path = _marker_path(run, output)
    marker_fields = (files.read(marker_path) or "").split()
    if len(marker_fields) == 2 and marker_fields[1] == made_from:
        log.info("keeping %s/%s, which this run has finished", run.out_dir, output)
        return marker_fields[0]
    _clear_finished_marker(run, output)
    write()
    version = uuid.uuid4().hex
    files.write(marker_path, f"{version} {made_from}")
    return version


def _run_id(run: Run) -> str:
    return hashlib.sha256(
        repr((run.as_of.epoch, run.as_of.run_date, run.policy)).encode()
    ).hexdigest()


def _validate_run_fingerprint(
    run: Run, input_fingerprint: str, keep_finished: bool
) -> str:
    """Return the run fingerprint after checking that this run's finished outputs used the same inputs.

    On a mismatch, return the stored fingerprint if `keep_finished` is set, otherwise raise `InputsChangedError`.
    """
    files = ControlFiles(run.spark)
    identity = f"{_run_id(run)}/{input_fingerprint}"
    for output in (expiry.REPORT_TABLE, clearance.RESULT_TABLE):
        made_from = (files.read(_marker_path(run, output)) or "").rpartition(" ")[2]
        if made_from != identity and made_from.startswith(_run_id(run)):
            if keep_finished:
                return made_from
            raise InputsChangedError(
                f"{run.out_dir}/{output} was made from other sources or lists: either run the day afresh, "
                "which discards hand edits, or ask to keep the finished outputs"
            )
    return identity


def _write_expiry_outputs(run: Run, identity: str) -> None:
    version = _write_if_stale(
        run, expiry.REPORT_TABLE, identity, partial(expiry.write_report, run)
    )
    report = expiry.read_report(run.spark, run.out_dir)
    steps = {
        expiry.UPLOAD_TABLE: partial(expiry.write_upload, run, report),
        review_partition_path(expiry.REVIEW, run.as_of.run_date): partial(
            expiry.publish_review, run, report
        ),
    }
    run_in_parallel(
        run.spark,
        *(
            partial(_write_if_stale, run, name, version, write)
            for name, write in steps.items()
        ),
    )


def _write_clearance_outputs(run: Run, identity: str, hold_uploads: bool) -> None:
    get_recommendations = cache(lambda: materialize(clearance.recommend(run)))
    version = _write_if_stale(
        run,
        clearance.RESULT_TABLE,
        identity,
        lambda: clearance.write_result(run, get_recommendations()),
    )
    review_path = review_partition_path(clearance.REVIEW_TABLE, run.as_of.run_date)
    steps = {review_path: lambda: clearance.publish_review(run, get_recommendations())}
    if not hold_uploads:
        result = clearance.read_result(run.spark, run.out_dir)
        steps[uploads.PRICES] = partial(uploads.write_regional_prices, run, result)
        steps[uploads.FLASH_DEALS] = partial(
            uploads.write_regional_flash_deals, run, result
        )
    run_in_parallel(
        run.spark,
        *(
            partial(_write_if_stale, run, name, version, write)
            for name, write in steps.items()
        ),
    )


def run_day(
    run: Run,
    hold_uploads: bool = False,
    afresh: bool = False,
    keep_finished: bool = False,
) -> None:
    """Validate every source, then write the outputs that this run has not finished yet.

    `hold_uploads` skips the regional uploads so that the clearance result can be approved first.
    If a source or list has changed since outputs were finished, the run fails before writing anything.
    In that case, pass `afresh` to rewrite all outputs or `keep_finished` to resume from the existing ones.
    """
    sources = {*EXPIRY_SOURCES, *CLEARANCE_SOURCES}
    run.tables.open(*sources)
    if afresh:
        _clear_finished_marker(run, expiry.REPORT_TABLE)
        _clear_finished_marker(run, clearance.RESULT_TABLE)
    identity = _validate_run_fingerprint(
        run, run.tables.fingerprint(*sources), keep_finished
    )
    jobs = partial(_write_expiry_outputs, run, identity), partial(
        _write_clearance_outputs, run, identity, hold_uploads
    )
    run_in_parallel(run.spark, *jobs)


def summarize_outputs(run: Run) -> DataFrame:
    """Read the output files and return the row count, distinct SKUs and total units per output and region."""
    regions = [region.name for region in run.policy.offers.regions]

    def read_output(
        name: str,
        schema: StructType,
        sku_col: str,
        units_col: str,
        regional: bool = False,
    ) -> DataFrame:
        df = read_csv(run.spark, f"{run.out_dir}/{name}", schema).select(
            (F.col("region") if regional else F.lit(ALL_REGIONS)).alias("region"),
            F.col(sku_col).alias("sku"),
            F.col(units_col).alias("units"),
        )
        # Add a null-SKU placeholder row per expected region so that empty outputs still appear in the summary.
        expected_regions = F.explode(
            F.lit(regions if regional else [ALL_REGIONS])
        ).alias("region")
        placeholders = run.spark.range(1, numPartitions=1).select(expected_regions)
        return df.unionByName(placeholders, allowMissingColumns=True).withColumn(
            "output", F.lit(name)
        )

    outputs = [
        read_output(expiry.REPORT_TABLE, REPORT_SCHEMA, "sku", "amount_to_clear"),
        read_output(
            expiry.UPLOAD_TABLE,
            offers.EXPIRY_UPLOAD_SCHEMA,
            "product_id",
            "limit_quantity",
        ),
        read_output(clearance.RESULT_TABLE, RESULT_SCHEMA, "sku", "qty_to_clear"),
        read_output(
            uploads.PRICES,
            offers.CLEARANCE_UPLOAD_SCHEMA,
            "product_id",
            "limit_quantity",
            True,
        ),
        read_output(
            uploads.FLASH_DEALS,
            offers.FLASH_DEAL_SCHEMA,
            "product_id",
            "quantity_upper_limit",
            True,
        ),
    ]
    return (
        reduce(DataFrame.unionByName, outputs)
        .groupBy("output", "region")
        .agg(
            F.count("sku").alias("row_count"),
            F.count_distinct("sku").alias("skus"),
            total("units").alias("units"),
        )
    )


def daily_markdown_run(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the daily job up to the clearance result, resume it for the regional uploads, and summarize the outputs.

    Returns one row per output and region with its row count, distinct SKUs and total units. Non-regional outputs
    use the region 'ALL'.
    """
    run = Run.of(spark, data, out_dir, as_of, policy)
    run_day(run, hold_uploads=True)
    run_day(run)
    return summarize_outputs(run)
