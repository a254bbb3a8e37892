"""Reader for the manually maintained CSV that maps warehouses to orgs and inventory IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.sources.csv_files import read_csv
from sellby.sources.schemas import (
    BIGINT,
    STRING,
    SchemaMismatchError,
    is_malformed_integer,
    schema_of,
)

# The file's first five column names. The first `sales_org_id` is the commerce org; the second is the clearance org.
MAP_HEADER = (
    "warehouse_number",
    "sales_org_id",
    "title",
    "sales_org_id",
    "inventory_id",
)
MAP_SCHEMA = schema_of(
    warehouse_id=BIGINT, org=BIGINT, title=STRING, map_org=BIGINT, inventory_id=BIGINT
)

# Number of records in use. Any notes the file's maintainers add below them are ignored.
MAX_MAP_RECORDS = 31


def read_warehouse_map(
    spark: SparkSession, path: str, max_records: int | None = None
) -> DataFrame:
    """Read the first five columns of the mapping file and add each record's 1-based `position`.

    Columns are read by position because the header has a duplicate name. An unexpected header or an invalid
    number fails the job.
    """
    raw_schema = schema_of(**dict.fromkeys(MAP_SCHEMA.names, STRING))
    raw_df = read_csv(spark, path, raw_schema, header=False, mode="PERMISSIVE")
    if len(raw_df.inputFiles()) != 1:
        raise SchemaMismatchError(f"{path}: the warehouse map must be a single file")
    header = tuple(raw_df.first() or ())
    if header != MAP_HEADER:
        raise SchemaMismatchError(f"{path}: the header is {header}, not {MAP_HEADER}")
    # A single multiline CSV is read as one partition, so IDs are consecutive, starting at 0 for the header.
    numbered_df = raw_df.withColumn("position", F.monotonically_increasing_id()).filter(
        F.col("position") > 0
    )
    columns = [
        _parse_bigint_strict(field.name) if field.dataType == BIGINT else field.name
        for field in MAP_SCHEMA
    ]
    return trim_warehouse_map(numbered_df, max_records).select("position", *columns)


def _parse_bigint_strict(name: str) -> Column:
    text = F.col(name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"warehouse map: {name} is not a number: "), text)
    )
    return (
        F.when(is_malformed_integer(text), parse_error)
        .otherwise(text.try_cast(BIGINT))
        .alias(name)
    )


def trim_warehouse_map(df: DataFrame, max_records: int | None) -> DataFrame:
    """Return the first `max_records` records, or all records if it is None."""
    return df if max_records is None else df.filter(F.col("position") <= max_records)


def summarize_mapped_stock(
    warehouse_map: DataFrame, stock_batch: DataFrame
) -> DataFrame:
    """Return each mapping row with counts of the batch records and distinct SKUs it brings into clearance."""
    stock_counts = stock_batch.groupBy("warehouse_id").agg(
        F.count("*").alias("batch_rows"), F.count_distinct("sku").alias("skus")
    )
    return warehouse_map.join(stock_counts, "warehouse_id", "left").fillna(
        0, ["batch_rows", "skus"]
    )
