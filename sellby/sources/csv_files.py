"""Lossless CSV reading and writing in a dialect compatible with spreadsheets and upload tools.

Quotes are escaped by doubling, whitespace is preserved, null is an empty field and the empty string is `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# These files are edited by hand. On a mounted directory, a stale .crc file would then cause a checksum error.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Spark reads both unquoted empty fields and values matching `nullValue` as null. Setting `nullValue` to a
# sentinel that never occurs in the data preserves quoted empty fields as empty strings.
_SENTINEL_TEXT = uuid.uuid4().hex


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that overwrites the entire target, regardless of the session's partition overwrite mode."""
    options = {
        **_CSV_OPTIONS,
        **_NO_CHECKSUM_OPTIONS,
        "lineSep": "\n",
        "partitionOverwriteMode": "static",
    }
    return df.write.format("csv").mode("overwrite").options(**options)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str | bool
) -> DataFrame:
    """Read CSV files with `schema`, failing fast on a header mismatch or malformed record."""
    strict_options = {
        "multiLine": True,
        "nullValue": _SENTINEL_TEXT,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**(_CSV_OPTIONS | strict_options | options))
        .csv(path)
    )
