"""Output sinks. Each writes one named output under a job's directory and returns a DataFrame that reads it back.

A rerun overwrites that output and leaves the rest of the directory unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sellby.policy import Region
from sellby.sources.csv_files import csv_writer, read_csv
from sellby.sources.files import ControlFiles
from sellby.sources.schemas import DATE

log = logging.getLogger(__name__)

# Holds ownership markers that record which sibling directories are job outputs.
CLAIMS_DIR = "_outputs"


def claim_output(spark: SparkSession, out_dir: str, name: str) -> str:
    """Register an output and return its path. Raise `FileExistsError` if it holds data that no job wrote."""
    files = ControlFiles(spark)
    output = name.split("/")[0]
    existing_entries = files.names(f"{out_dir}/{output}")
    if output not in files.names(f"{out_dir}/{CLAIMS_DIR}"):
        if existing_entries:
            raise FileExistsError(
                f"{out_dir}/{output} is not an earlier output, so it is not replaced"
            )
        files.make_folder(f"{out_dir}/{CLAIMS_DIR}/{output}")
    log.info("writing %s/%s", out_dir, name)
    return f"{out_dir}/{name}"


def write_table(
    df: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write Parquet. Partitioned output is rebalanced so small partitions get one file and large ones are split."""
    path = claim_output(df.sparkSession, out_dir, name)
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_stage_snapshot(df: DataFrame, out_dir: str, stage: str) -> DataFrame:
    """Save an intermediate table for inspection. Downstream stages read the snapshot to avoid recomputation."""
    return write_table(df, out_dir, f"stages/{stage}")


def write_upload_csv(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write CSV with a header: one file for a small output, evenly sized files for a large one."""
    path = claim_output(df.sparkSession, out_dir, name)
    csv_writer(df.hint("rebalance")).save(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_regional_csv(
    df: DataFrame, out_dir: str, name: str, regions: Sequence[Region]
) -> DataFrame:
    """Write CSV partitioned as `region=<name>` in a single pass. Empty regions get a header-only file."""
    path = claim_output(df.sparkSession, out_dir, name)
    csv_writer(df.hint("rebalance", "region")).partitionBy("region").save(path)
    files = ControlFiles(df.sparkSession)
    header = ",".join(column for column in df.columns if column != "region")
    for partition_dir in {f"region={region.name}" for region in regions} - set(
        files.names(path)
    ):
        files.write(f"{path}/{partition_dir}/part-00000.csv", f"{header}\n")
    return read_csv(df.sparkSession, path, df.schema).select(df.columns)


def sort_output(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `keys` so the output is globally sorted when read in file name order."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_ordered_csv(
    df: DataFrame, out_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Write CSV partitioned by the first key and sorted by the remaining keys."""
    path = claim_output(df.sparkSession, out_dir, name)
    csv_writer(sort_output(df, keys)).partitionBy(keys[0]).save(path)
    return read_csv(df.sparkSession, path, df.schema).select(df.columns)


def review_partition_path(name: str, run_date: date) -> str:
    """Return the path of a review table's `run_date` partition, relative to the job's directory."""
    return f"{name}/run_date={run_date.isoformat()}"


def publish_review_table(
    df: DataFrame, out_dir: str, name: str, run_date: date
) -> DataFrame:
    """Overwrite one `run_date` partition of a review table and return the full table.

    The partition directory is written directly because dynamic partition overwrite would leave stale rows
    when a rerun finds nothing to review.
    """
    rows = df.drop("run_date")
    rows.write.mode("overwrite").parquet(
        claim_output(df.sparkSession, out_dir, review_partition_path(name, run_date))
    )
    schema = StructType(list(rows.schema)).add("run_date", DATE)
    return (
        df.sparkSession.read.schema(schema)
        .parquet(f"{out_dir}/{name}")
        .select("run_date", *rows.columns)
    )
