"""Transformations for batches, balances and receipts from the warehouse system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.clock import RunClock
from sellby.functions.dates import days_before, epoch_day, local_expiry_date, utc_date
from sellby.keys import BATCH_KEY, LISTING_KEY, LOCATION_KEY, STOCK_ITEM_KEY
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import all_of
from sellby.operators.running import SlicedWindow, add_running_totals
from sellby.policy import StockScope

# Per-SKU storage class and shelf-life limits from the warehouse system.
ITEM_LIMIT_COLUMNS = [
    "storage_class",
    "shelf_life",
    "outbound_days",
    "receiving_days",
    "reminder_days",
]


def location_units() -> Column:
    """Return the sum of a balance row's unallocated and allocated units, or null if either is null."""
    return F.col("quantity") + F.col("allocated_qty")


def tracking_conditions(scope: StockScope) -> tuple[Column, Column, Column]:
    """Return three product predicates: shelf life is tracked, storage class is in `scope`, category is in `scope`."""
    no_filter = F.lit(True)
    category = F.col("category_id")
    class_filter = (
        no_filter
        if scope.storage_classes is None
        else F.col("storage_class").isin(*scope.storage_classes)
    )
    min_category_filter = (
        no_filter if scope.min_category is None else category >= scope.min_category
    )
    max_category_filter = (
        no_filter if scope.max_category is None else category <= scope.max_category
    )
    return (
        F.col("check_shelf_life") == 1,
        class_filter,
        min_category_filter & max_category_filter,
    )


def filter_tracked_stock(
    stock_batch: DataFrame, product: DataFrame, scope: StockScope
) -> DataFrame:
    """Filter batch records to shelf-life-tracked products in `scope` and add their item limit columns."""
    return stock_batch.join(
        product.filter(all_of(tracking_conditions(scope))).select(
            "sku", *ITEM_LIMIT_COLUMNS
        ),
        "sku",
    )


def batch_stock(
    stock_batch: DataFrame, stock_balance: DataFrame, scope: StockScope
) -> DataFrame:
    """Return each batch record in a sellable location, with the location's `balance`.

    Balances have no expiry date, so every record gets the full balance of its location. Balances are aggregated
    before the join to avoid a many-to-many fan-out.
    """
    records = stock_batch.filter(F.col("location_type").isin(*scope.location_types))
    balances = stock_balance.groupBy(LOCATION_KEY).agg(
        F.sum(location_units()).alias("balance")
    )
    return join_lookup(records, balances, LOCATION_KEY)


def batch_quantity(stock: DataFrame) -> DataFrame:
    """Sum the units per batch over all its tracked records; null if every balance is null.

    The item limit columns are part of the grouping key, so Spark can push downstream filters on batch dates down
    to the batch records, before the join to the balances.
    """
    return stock.groupBy(*BATCH_KEY, *ITEM_LIMIT_COLUMNS).agg(
        F.sum("balance").alias("quantity")
    )


def describe_batches(
    batches: DataFrame, warehouse_dim: DataFrame, scope: StockScope
) -> DataFrame:
    """Filter batches to in-scope warehouses and add time zone, org, reminder time, shipping cutoff and expiry date."""
    warehouses = (
        warehouse_dim.filter(F.col("is_active") == 1)
        if scope.active_warehouses_only
        else warehouse_dim
    )
    expiry = F.col("expire_epoch")
    return batches.join(
        warehouses.select("warehouse_id", "org", "time_zone"), "warehouse_id"
    ).withColumns(
        {
            "cutoff_epoch": days_before(expiry, F.col("outbound_days")),
            "reminder_epoch": days_before(expiry, F.col("reminder_days")),
            "expiry_date": local_expiry_date(expiry, F.col("time_zone")),
        }
    )


def filter_shippable(batches: DataFrame, as_of: RunClock) -> DataFrame:
    """Return batches that have neither expired nor passed their shipping cutoff."""
    return batches.filter(
        (F.col("expire_epoch") > as_of.epoch) & (F.col("cutoff_epoch") > as_of.epoch)
    )


def filter_reminder_window(batches: DataFrame, as_of: RunClock) -> DataFrame:
    """Return batches with an expiry date that have reached their reminder time but not their shipping cutoff."""
    in_window = (F.col("reminder_epoch") <= as_of.epoch) & (
        F.col("cutoff_epoch") > as_of.epoch
    )
    return batches.filter((F.col("expire_epoch") != 0) & in_window)


def latest_receipt(inbound_item: DataFrame) -> DataFrame:
    """Return the last-entered receipt line per SKU and warehouse, which may not be the most recently received."""
    return inbound_item.groupBy(STOCK_ITEM_KEY).agg(
        F.max("rec_id").alias("rec_id"),
        F.max_by("quantity", "rec_id").alias("quantity"),
        utc_date(F.max_by("received_epoch", "rec_id")).alias("received_date"),
    )


def filter_settled_receipts(
    batches: DataFrame, receipts: DataFrame, as_of: RunClock, days: int
) -> DataFrame:
    """Return batches of items last received more than `days` days ago, with that `received_date`."""
    aged_receipts = receipts.filter(F.col("received_date") < F.lit(as_of.day(-days)))
    return join_lookup(
        batches, aged_receipts.select(*STOCK_ITEM_KEY, "received_date"), STOCK_ITEM_KEY
    )


def restrict_to_candidates(df: DataFrame, pool: DataFrame) -> DataFrame:
    """Filter to rows whose SKU has a batch in the clearance pool, in any warehouse."""
    return df.join(pool.select("sku").distinct(), "sku", "left_semi")


def mapped_warehouses(warehouse_map: DataFrame) -> DataFrame:
    """Return warehouses mapped to both a sales `org` and the `inventory_id` their stock is recorded under."""
    return warehouse_map.select(
        "warehouse_id", F.col("map_org").alias("org"), "inventory_id"
    ).dropna()


def map_pool_to_orgs(pool: DataFrame, warehouse_map: DataFrame) -> DataFrame:
    """Add `org` and `inventory_id` to each batch.

    Batches in unmapped warehouses are dropped; a warehouse with several mappings yields one row per batch and mapping.
    """
    return pool.join(mapped_warehouses(warehouse_map), "warehouse_id")


def attach_sku_master(
    batches: DataFrame, warehouses: DataFrame, sku_master: DataFrame
) -> DataFrame:
    """Left join each batch to its SKU's master rows across all warehouses of its org.

    A batch outside the active `warehouses` has a null org and matches master rows whose org is also null.
    """
    renamed_master = sku_master.withColumnsRenamed(
        {
            "sku": "master_sku",
            "org": "master_org",
            "warehouse_id": "inventory_warehouse_id",
        }
    )
    join_condition = (F.col("sku") == F.col("master_sku")) & F.col("org").eqNullSafe(
        F.col("master_org")
    )
    return (
        batches.join(warehouses, "warehouse_id", "left")
        .join(renamed_master, join_condition, "left")
        .drop("master_sku", "master_org")
    )


def running_net_stock(stock: DataFrame, crowded: bool = True) -> DataFrame:
    """Add `running_total`: the cumulative sum of quantity minus booking per item, ordered by expiry.

    The total is null from the first null quantity onward. Rows with a null org use only their own net quantity.
    `crowded` enables skew handling for SKUs that may have too many batches for one task.
    """
    net_qty = F.col("quantity") - F.col("booking")
    slice_by = epoch_day(F.col("expire_epoch")) if crowded else None
    expiry_window = SlicedWindow(
        STOCK_ITEM_KEY,
        ["expire_epoch", "inventory_warehouse_id", "booking_day"],
        slice_by,
    )
    with_totals = add_running_totals(
        stock,
        expiry_window,
        net_units=net_qty,
        unknown_rows=net_qty.isNull().cast("int"),
    )
    running_total = F.when(F.col("org").isNull(), net_qty).when(
        F.col("unknown_rows") == 0, F.col("net_units")
    )
    return with_totals.withColumn("running_total", running_total).drop(
        "net_units", "unknown_rows"
    )


def fefo_window(crowded: bool = True) -> SlicedWindow:
    """Return the first-expired, first-out (FEFO) window per listing. `crowded` slices it by day to handle skew."""
    slice_by = epoch_day(F.col("cutoff_epoch")) if crowded else None
    return SlicedWindow(LISTING_KEY, ["cutoff_epoch", "warehouse_id"], slice_by)
