"""Stock on hand, the shared input to both pricing plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.keys import BATCH_KEY, LOCATION_KEY
from sellby.operators import stock
from sellby.operators.running import find_skewed_keys
from sellby.policy import StockScope
from sellby.sources.tables import Inputs, Tables, read_table

STOCK_SOURCES = ("stock_batch", "stock_balance", "product", "warehouse_dim")
ALL_TRACKED_STOCK = StockScope()


def get_tracked_batches(
    tables: Tables, scope: StockScope = ALL_TRACKED_STOCK
) -> DataFrame:
    """Return every batch in `scope` with its quantity, limits and dates."""
    stock_batch, stock_balance, product, warehouse_dim = tables.open(*STOCK_SOURCES)
    return (
        stock.filter_tracked_stock(stock_batch, product, scope)
        .transform(stock.batch_stock, stock_balance, scope)
        .transform(stock.batch_quantity)
        .transform(stock.describe_batches, warehouse_dim, scope)
    )


def has_skewed_skus(tables: Tables, scope: StockScope = ALL_TRACKED_STOCK) -> bool:
    """Check whether any SKU in `scope` has so many batch records that its running totals must be split across tasks."""
    skewed_skus = find_skewed_keys(tables["stock_batch"], ["sku"])
    return (
        not skewed_skus.isEmpty()
        and not stock.filter_tracked_stock(
            skewed_skus, tables["product"], scope
        ).isEmpty()
    )


def batch_stock(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the sellable locations of each batch with their balances.

    One row per location and expiry. If `records` exceeds 1, the balance is counted that many times in the batch total.
    """
    records = stock.batch_stock(
        *Tables.of(spark, data).open("stock_batch", "stock_balance"), ALL_TRACKED_STOCK
    )
    per_location = records.groupBy(*LOCATION_KEY, "expire_epoch")
    return per_location.agg(
        F.count("*").alias("records"), F.max("balance").alias("balance")
    )


def batch_quantities(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return units on hand per batch for stock with shelf-life tracking.

    One row per SKU, warehouse and expiry timestamp, with its shipping cutoff and warehouse-local expiry date.
    Batches whose locations have no balance row are excluded.
    """
    batches = get_tracked_batches(Tables.of(spark, data))
    return batches.select(*BATCH_KEY, "quantity", "cutoff_epoch", "expiry_date")


def latest_receipt(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the latest receipt per SKU and warehouse, by entry order rather than receipt time.

    Expiry control uses its UTC date to exclude recently restocked items.
    """
    return stock.latest_receipt(read_table(spark, data, "inbound_item"))
