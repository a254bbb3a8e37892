"""The daily sales table, maintained incrementally from newly loaded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.functions.numeric import bigint_lit, total
from sellby.keys import LISTING_DAY_KEY
from sellby.operators.demand import filter_order_window
from sellby.sources.schemas import BIGINT, DATE, schema_of
from sellby.sources.store import StoredTable

SALES_SCHEMA = schema_of(
    sku=BIGINT,
    org=BIGINT,
    order_day=DATE,
    row_count=BIGINT,
    units=BIGINT,
    first_load=BIGINT,
    last_load=BIGINT,
)


def daily_sales_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/daily_sales", SALES_SCHEMA, "order_day")


def _combine(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    return (
        stored.unionByName(loaded)
        .groupBy(LISTING_DAY_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("units").alias("units"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )


def apply_sales_load(order_lines: DataFrame, out_dir: str, load_id: int) -> StoredTable:
    """Merge a load's paid order lines into the daily sales table, skipping loads that were already applied.

    Only the `order_day` partitions in the load are rewritten, so a late-arriving row updates only its own day.
    """
    table = daily_sales_table(order_lines.sparkSession, out_dir)
    daily_totals = (
        filter_order_window(order_lines)
        .groupBy(LISTING_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            total("quantity").alias("units"),
            bigint_lit(load_id).alias("first_load"),
            bigint_lit(load_id).alias("last_load"),
        )
    )
    table.merge(daily_totals, _combine, load_id)
    return table
