"""Ingestion of the warehouse system's stock batch export, in which all IDs are strings."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sellby.sources.csv_files import read_csv
from sellby.sources.schemas import (
    SOURCE_SCHEMAS,
    STRING,
    conform_columns,
    is_malformed_integer,
    schema_of,
)
from sellby.sources.sinks import write_table
from sellby.workspace import run_in_parallel, materialize

# Export column names, in file order, mapped to internal column names.
EXPORT_COLUMNS = {
    "rec_id": "batch_id",
    "ITEM_NUMBER": "sku",
    "warehouse_number": "warehouse_id",
    "location_no": "location_no",
    "location_type": "location_type",
    "expire_dtm": "expire_epoch",
}
# Quarantine reason for each numeric field. The first field that fails to parse determines the reason.
REJECTION_REASONS = {
    "rec_id": "bad_batch_id",
    "ITEM_NUMBER": "bad_sku",
    "warehouse_number": "bad_warehouse",
    "location_type": "bad_location_type",
    "expire_dtm": "bad_expiry",
}
MALFORMED = "malformed"
LOADED = "loaded"


class IngestResult(NamedTuple):
    loaded: DataFrame
    quarantine: DataFrame


def _rejection_reason() -> Column:
    parse_errors = [
        F.when(is_malformed_integer(F.col(name)), reason)
        for name, reason in REJECTION_REASONS.items()
    ]
    return F.coalesce(F.when(F.col("raw_record").isNotNull(), MALFORMED), *parse_errors)


def ingest_stock_export(
    spark: SparkSession, export_path: str, out_dir: str, line_breaks: bool = True
) -> IngestResult:
    """Load an export into `<out_dir>/stock_batch.parquet`.

    Records with an invalid number or the wrong field count are quarantined unchanged, with a rejection reason.
    Empty numeric fields are loaded as null. `line_breaks` allows multiline fields, which limits each file to a
    single task; disable it to let Spark split large files.
    """
    raw_schema = schema_of(**dict.fromkeys([*EXPORT_COLUMNS, "raw_record"], STRING))
    csv_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "raw_record"}
    raw_df = read_csv(
        spark, export_path, raw_schema, multiLine=line_breaks, **csv_options
    )
    records = materialize(raw_df.withColumn("reason", _rejection_reason()))
    is_valid = F.col("reason").isNull()
    valid_df = conform_columns(
        records.filter(is_valid), SOURCE_SCHEMAS["stock_batch"], EXPORT_COLUMNS
    )
    outputs = run_in_parallel(
        spark,
        partial(write_table, valid_df, out_dir, "stock_batch.parquet"),
        partial(
            write_table, records.filter(~is_valid), out_dir, "stock_batch_quarantine"
        ),
    )
    return IngestResult(*outputs)


def get_ingest_outcomes(result: IngestResult) -> DataFrame:
    """Return every exported record with its `outcome` and any fields that could be parsed."""
    batch_id, *fields = SOURCE_SCHEMAS["stock_batch"]
    schema = StructType([batch_id, StructField("outcome", STRING), *fields])
    rejected_df = conform_columns(
        result.quarantine, schema, {**EXPORT_COLUMNS, "reason": "outcome"}
    )
    return rejected_df.unionByName(result.loaded.withColumn("outcome", F.lit(LOADED)))
