"""Compute when each flash deal reaches its quantity limit, from the promotion and order streams.

A deal may arrive after its orders, and a late order can move its sellout earlier. Both streams are therefore
persisted, and each micro-batch recomputes its new deals and the existing deals that overlap its orders.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, midnight_epoch
from sellby.functions.dates import epoch_week, utc_date
from sellby.keys import LISTING_KEY
from sellby.operators.catalog import attach_listing_keys
from sellby.operators.demand import filter_purchases
from sellby.operators.intervals import (
    SKEW_THRESHOLD,
    crowded_keys,
    range_join,
    sum_over_periods,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct, keep_positive
from sellby.operators.running import SlicedWindow, add_running_totals
from sellby.sources.schemas import BIGINT, DATE, TIMESTAMP, schema_of
from sellby.sources.store import StoredTable
from sellby.sources.tables import read_table
from sellby.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    run_foreach_batch,
    read_stream,
)
from sellby.workspace import run_in_parallel, materialize, new_scratch_dir

DEAL_SCHEMA = schema_of(
    promotion_id=BIGINT,
    sku=BIGINT,
    org=BIGINT,
    start_epoch=BIGINT,
    end_epoch=BIGINT,
    limit_quantity=BIGINT,
    week=DATE,
)
SALE_SCHEMA = schema_of(
    sku=BIGINT, org=BIGINT, ordered_at=TIMESTAMP, quantity=BIGINT, day=DATE
)
SELLOUT_SCHEMA = schema_of(
    promotion_id=BIGINT,
    sku=BIGINT,
    org=BIGINT,
    limit_quantity=BIGINT,
    units=BIGINT,
    sold_out_at=TIMESTAMP,
    units_after=BIGINT,
    week=DATE,
)

# Deals with the same values in these columns sell out at the same time.
_DEAL_TERM_COLUMNS = [*LISTING_KEY, "start_epoch", "end_epoch", "limit_quantity"]


def _compute_cumulative_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Sum `quantity` per key and timestamp, and add its inclusive running total as `so_far`."""
    sales_by_timestamp = sales.groupBy(*keys, "ordered_at").agg(
        F.sum("quantity").alias("quantity")
    )
    window = SlicedWindow(
        keys, ["ordered_at"], F.floor(F.unix_seconds("ordered_at") / SECONDS_PER_HOUR)
    )
    return add_running_totals(sales_by_timestamp, window, so_far=F.col("quantity"))


def _find_sellouts_by_deal(deal_terms: DataFrame, sales: DataFrame) -> DataFrame:
    """Range join sales to each deal and find when the running total reaches the deal's limit."""
    order_epoch = F.unix_seconds("ordered_at")
    return (
        range_join(
            sales,
            deal_terms,
            LISTING_KEY,
            order_epoch,
            F.col("start_epoch"),
            F.col("end_epoch"),
        )
        .transform(_compute_cumulative_sales, _DEAL_TERM_COLUMNS)
        .filter(F.col("so_far") >= F.col("limit_quantity"))
        .groupBy(_DEAL_TERM_COLUMNS)
        .agg(
            F.max("so_far").alias("units"),
            F.min("ordered_at").alias("sold_out_at"),
            (F.max("so_far") - F.min("so_far")).alias("units_after"),
        )
    )


def _find_sellouts_by_listing(deal_terms: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute one running total per listing and use it to look up when each deal's last unit sold."""
    order_epoch = F.unix_seconds("ordered_at")
    quantity = F.col("quantity")
    running_total = F.col("so_far")
    units = F.col("units")
    units_before = F.col("units_before")
    limit = F.col("limit_quantity")
    totals = sum_over_periods(
        sales,
        deal_terms,
        LISTING_KEY,
        order_epoch,
        F.col("start_epoch"),
        F.col("end_epoch"),
        units=quantity,
    )
    sellouts = range_join(
        totals.filter(units >= limit),
        materialize(_compute_cumulative_sales(sales, LISTING_KEY)),
        LISTING_KEY,
        at=units_before + F.least(limit, units) - 1,
        start=running_total - quantity,
        end=running_total,
    )
    return sellouts.select(
        *_DEAL_TERM_COLUMNS,
        units,
        F.col("ordered_at").alias("sold_out_at"),
        (units_before + units - running_total).alias("units_after"),
    )


def find_sellouts(
    deals: DataFrame, sales: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the deals whose sales reach their limit. Sales of skewed listings are not replicated per deal."""
    deal_terms = select_distinct(deals, *_DEAL_TERM_COLUMNS)
    skewed_keys = crowded_keys(
        deals, LISTING_KEY, F.col("start_epoch"), F.col("end_epoch"), skew_threshold
    )
    if skewed_keys is None:
        sellouts = _find_sellouts_by_deal(deal_terms, sales)
    else:
        skewed_dfs = (
            join_lookup(df, skewed_keys, LISTING_KEY) for df in (deal_terms, sales)
        )
        non_skewed_dfs = (
            join_lookup(df, skewed_keys, LISTING_KEY, "left_anti")
            for df in (deal_terms, sales)
        )
        sellouts = _find_sellouts_by_listing(*skewed_dfs).unionByName(
            _find_sellouts_by_deal(*non_skewed_dfs)
        )
    return join_lookup(deals, sellouts, _DEAL_TERM_COLUMNS)


@dataclass(frozen=True)
class SelloutTracker:
    deals: StoredTable
    sales: StoredTable
    sellouts: StoredTable
    data_dir: str

    def absorb(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch of both streams. Sales only increase, so a sold-out deal stays sold out."""
        spark = self.deals.spark
        is_deal = F.col("promotion_id").isNotNull()
        promotions = (
            batch_df.filter(is_deal)
            .drop(*LISTING_KEY)
            .withColumn("week", epoch_week(F.col("start_epoch")))
        )
        keyed_promotions = attach_listing_keys(
            promotions, read_table(spark, self.data_dir, "product_price")
        )
        # Every use of a micro-batch rescans all of it, including orders, so materialize its few deals once.
        new_deals = materialize(keyed_promotions.select(DEAL_SCHEMA.names))
        day = utc_date(F.unix_seconds("ordered_at"))
        new_sales = (
            batch_df.filter(~is_deal).withColumn("day", day).select(SALE_SCHEMA.names)
        )
        affected_deals = new_deals
        if not self.deals.is_empty:
            affected_deals = materialize(
                new_deals.unionByName(self._deals_during(new_sales)).distinct()
            )
        *_, (start_epoch, end_epoch) = run_in_parallel(
            spark,
            partial(self.deals.upsert, new_deals, ["promotion_id"]),
            partial(self.sales.append, new_sales, batch),
            affected_deals.agg(F.min("start_epoch"), F.max("end_epoch")).first,
        )
        if start_epoch is not None:
            sellouts = find_sellouts(
                affected_deals, self._sales_between(start_epoch, end_epoch)
            )
            self.sellouts.upsert(
                sellouts.select(SELLOUT_SCHEMA.names), ["promotion_id"]
            )

    def _deals_during(self, sales: DataFrame) -> DataFrame:
        order_epoch = F.unix_seconds("ordered_at")
        time_ranges = sales.groupBy(LISTING_KEY).agg(
            F.min(order_epoch).alias("first"), F.max(order_epoch).alias("last")
        )
        overlaps = (F.col("start_epoch") <= F.col("last")) & (
            F.col("end_epoch") > F.col("first")
        )
        unexpired_deals = self.deals.read().filter(
            F.col("end_epoch") > sales.agg(F.min(order_epoch)).scalar()
        )
        return (
            join_lookup(unexpired_deals, time_ranges, LISTING_KEY)
            .filter(overlaps)
            .select(DEAL_SCHEMA.names)
        )

    def _sales_between(self, start_epoch: int, end_epoch: int) -> DataFrame:
        day_starts = {
            day: midnight_epoch(date.fromisoformat(day))
            for day in self.sales.partitions
        }
        return self.sales.read(
            [
                day
                for day, day_start in day_starts.items()
                if start_epoch - SECONDS_PER_DAY < day_start < end_epoch
            ]
        )


def stream_flash_deal_sellout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of sold-out flash deals, with the sellout time and the units ordered after it.

    One row per deal whose paid units reached its limit. `units_after` shows the demand that a higher limit would have
    served.
    """
    out_dir = out_dir or new_scratch_dir(spark, "streams")
    tracker = SelloutTracker(
        deals=StoredTable(
            spark, f"{out_dir}/flash_sellouts_deals", DEAL_SCHEMA, "week"
        ),
        sales=StoredTable(spark, f"{out_dir}/flash_sellouts_sales", SALE_SCHEMA, "day"),
        sellouts=StoredTable(
            spark, f"{out_dir}/flash_sellouts", SELLOUT_SCHEMA, "week"
        ),
        data_dir=data_dir,
    )
    deals = (
        keep_positive(read_stream(spark, data_dir, "promotion", pace), "limit_quantity")
        .filter(
            (F.col("is_flash") == "Y") & (F.col("end_epoch") > F.col("start_epoch"))
        )
        .select(
            "promotion_id", "price_id", "start_epoch", "end_epoch", "limit_quantity"
        )
    )
    sales = filter_purchases(read_stream(spark, data_dir, "order_line", pace)).select(
        *LISTING_KEY, "ordered_at", "quantity"
    )
    run_foreach_batch(
        deals.unionByName(sales, allowMissingColumns=True),
        tracker.absorb,
        out_dir,
        "flash_sellouts",
        pace,
    )
    return tracker.sellouts.read().drop("week")
