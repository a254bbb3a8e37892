"""Reports for warehouse teams: pick lists, stock age and data quality issues that affect batch quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_left, epoch_week
from sellby.functions.numeric import clamp_non_negative, total
from sellby.keys import BATCH_KEY, LOCATION_KEY, STOCK_ITEM_KEY
from sellby.operators.running import rank_in_large_groups
from sellby.operators.stock import location_units
from sellby.plans.clearance import ClearancePlan
from sellby.plans.stock import get_tracked_batches
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.sinks import write_ordered_csv
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import new_scratch_dir

# Inclusive upper bound of each age band, in whole days left. The last band is unbounded.
AGE_BANDS = {"units_0_2": 2, "units_3_7": 7, "units_8_30": 30}
OPEN_AGE_BAND = "units_31_plus"


def clearance_pick_list(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the clearance pool as one numbered pick list per warehouse, earliest cutoff first.

    `position` is a global row number. `warehouse_position` and `cumulative_units` reset for each warehouse, so that a
    shift can be assigned the first N units.
    """
    pool = ClearancePlan.of(spark, data, as_of, policy).pool.select(
        *BATCH_KEY, "cutoff_epoch", "quantity"
    )
    ranked = rank_in_large_groups(
        pool, "warehouse_id", ["cutoff_epoch", "sku"], "quantity"
    ).select(
        *pool.columns,
        "position",
        F.col("group_position").alias("warehouse_position"),
        F.col("cumulative").alias("cumulative_units"),
    )
    out_dir = out_dir or new_scratch_dir(spark, "reports")
    return write_ordered_csv(
        ranked, out_dir, "pick_lists", ["warehouse_id", "position"]
    )


def clearance_pool_outlook(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    runs: int = 30,
) -> DataFrame:
    """Project the clearance pool over the next `runs` daily runs, assuming no stock movements.

    Each batch is in the pool for one contiguous range of runs, so a single scan of the stock covers all runs.
    """
    batches = get_tracked_batches(Tables.of(spark, data), policy.clearance.stock)
    first_run = F.ceil((F.col("reminder_epoch") - as_of.epoch) / SECONDS_PER_DAY)
    last_run = F.ceil((F.col("cutoff_epoch") - as_of.epoch) / SECONDS_PER_DAY) - 1
    run_index = F.col("run")
    return (
        batches.filter(
            (F.col("expire_epoch") != 0)
            & (first_run <= last_run)
            & (first_run < runs)
            & (last_run >= 0)
        )
        .withColumn(
            "run",
            F.explode(
                F.sequence(
                    clamp_non_negative(first_run), F.least(last_run, F.lit(runs - 1))
                )
            ),
        )
        .groupBy(
            F.date_add(F.lit(as_of.run_date), run_index.cast("int")).alias("run_date"),
            "warehouse_id",
        )
        .agg(
            F.count("*").alias("batches"),
            F.count_distinct("sku").alias("skus"),
            total("quantity").alias("units"),
            F.count_if(run_index == first_run).alias("entering"),
            F.count_if(run_index == last_run).alias("leaving"),
        )
    )


def stock_age_profile(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Sum units per warehouse and storage class by time left to ship, including stock past its cutoff.

    Each batch counts towards exactly one band: undated, expired, past the shipping cutoff, or a range of days left.
    """
    expiry = F.col("expire_epoch")
    cutoff = F.col("cutoff_epoch")
    band_conditions = {
        "undated_units": (expiry == 0) | cutoff.isNull(),
        "expired_units": expiry <= as_of.epoch,
        "unshippable_units": cutoff <= as_of.epoch,
        **{
            name: days_left(cutoff, as_of) <= max_days
            for name, max_days in AGE_BANDS.items()
        },
        OPEN_AGE_BAND: F.lit(True),
    }
    return (
        get_tracked_batches(Tables.of(spark, data))
        .withColumn(
            "band",
            F.coalesce(
                *(
                    F.when(condition, name)
                    for name, condition in band_conditions.items()
                )
            ),
        )
        .groupBy("warehouse_id", "storage_class")
        .agg(
            F.count("*").alias("batches"),
            *(
                total("quantity", where=F.col("band") == name).alias(name)
                for name in band_conditions
            ),
        )
    )


def inventory_reconciliation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Reconcile sellable stock in the commerce system with free units in the warehouse system.

    Returns one row per SKU and warehouse in either system. `outcome` is 'oversold' if the commerce quantity exceeds
    the warehouse balance, and 'hidden' if it is lower.
    """
    inventory, stock_balance = Tables.of(spark, data).open("inventory", "stock_balance")
    balances = stock_balance.groupBy(STOCK_ITEM_KEY).agg(
        total("quantity").alias("balance_qty")
    )
    difference = F.col("available_qty") - F.col("balance_qty")
    outcome = (
        F.when(F.col("listed").isNull(), "only_balance")
        .when(F.col("balance_qty").isNull(), "only_inventory")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(difference > 0, "oversold")
        .otherwise("hidden")
    )
    joined = inventory.withColumn("listed", F.lit(True)).join(
        balances, STOCK_ITEM_KEY, "full"
    )
    return joined.withColumns({"difference": difference, "outcome": outcome}).drop(
        "listed"
    )


def shared_location_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find locations whose balance is overcounted (multiple batch records) or omitted (no batch records).

    `miscounted_units` is positive when batch quantities are overstated and negative when they are understated.
    """
    stock_batch, stock_balance = Tables.of(spark, data).open(
        "stock_batch", "stock_balance"
    )
    batch_counts = stock_batch.groupBy(LOCATION_KEY).agg(
        F.count("*").alias("batch_rows"),
        F.count_distinct("expire_epoch").alias("expiries"),
    )
    return (
        stock_balance.groupBy(LOCATION_KEY)
        .agg(total(location_units()).alias("balance_units"))
        .join(batch_counts, LOCATION_KEY, "left")
        .fillna(0, ["batch_rows", "expiries"])
        .filter(F.col("batch_rows") != 1)
        .withColumn(
            "miscounted_units", F.col("balance_units") * (F.col("batch_rows") - 1)
        )
    )


def short_dated_receipts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count receipts accepted with remaining shelf life below the receiving limit, per warehouse and week.

    Weeks start on Tuesday. Remaining shelf life is the whole days from receipt to expiry, and `median_life` is exact.
    Lines missing either date, or whose product has no receiving limit, are excluded.
    """
    inbound_item, product = Tables.of(spark, data).open("inbound_item", "product")
    expiry = F.col("expire_epoch")
    received = F.col("received_epoch")
    shelf_life_days = F.floor((expiry - received) / SECONDS_PER_DAY)
    is_short_dated = shelf_life_days < F.col("receiving_days")
    # Compute the exact median from a histogram of whole days, so no task holds a full week of receipts in memory.
    histogram = (
        inbound_item.filter((expiry != 0) & received.isNotNull())
        .join(product.select("sku", "receiving_days").dropna(), "sku")
        .groupBy(
            "warehouse_id",
            epoch_week(received).alias("week_start"),
            shelf_life_days.alias("life"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_short_dated).alias("short_lines"),
            total("quantity", where=is_short_dated).alias("short_units"),
        )
    )
    return histogram.groupBy("warehouse_id", "week_start").agg(
        *(F.sum(name).alias(name) for name in ("lines", "short_lines", "short_units")),
        F.percentile("life", 0.5, F.col("lines")).alias("median_life"),
    )
