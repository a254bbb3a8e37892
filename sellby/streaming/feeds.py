"""Helpers for reading source tables as file streams and running streaming queries.

Files can arrive out of order and contain arbitrarily late rows, so a watermark would drop data. Aggregates are kept
in Spark's state store. Row-level state would grow without bound there, so it is appended to stored tables instead.
Every step is idempotent or records its batch ID, so a micro-batch that Spark replays after a restart is applied
exactly once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sellby.sources.files import ControlFiles
from sellby.sources.schemas import SOURCE_SCHEMAS, check_schema
from sellby.sources.tables import table_path

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger. Without an `interval` (e.g. '1 minute'), a stream processes available data and stops."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read a source table as a stream. Existing files must match the expected schema."""
    path, expected_schema = table_path(data_dir, name), SOURCE_SCHEMAS[name]
    files = ControlFiles(spark)
    has_data = any(not entry.startswith(("_", ".")) for entry in files.names(path))
    source_schema = spark.read.parquet(path).schema if has_data else expected_schema
    if files.is_file(path):
        # The file source requires a directory or glob, so pass a single file as a glob pattern.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    stream = (
        spark.readStream.schema(source_schema)
        .option("maxFilesPerTrigger", options.files_per_batch)
        .parquet(path)
    )
    return check_schema(stream, expected_schema, name)


def run_streams(
    writers: Mapping[str, DataStreamWriter], out_dir: str, options: StreamOptions
) -> None:
    """Run named streams concurrently, resuming each from its checkpoint in `out_dir`. If one fails, stop them all."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{out_dir}/checkpoints/{name}"
                )
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Run a single stream, calling `process_batch` with each micro-batch and its batch ID."""
    run_streams(
        {name: stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)},
        out_dir,
        options,
    )
