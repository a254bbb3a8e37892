"""Expiry control: find chilled batches that will not sell before their cutoff and compute their discounts."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions import dates
from sellby.functions.labels import category_number
from sellby.functions.risk import AT_RISK
from sellby.keys import BATCH_KEY, LISTING_KEY
from sellby.operators import availability, catalog, demand, pricing, stock
from sellby.operators.rows import select_distinct, keep_positive, repeat_rows
from sellby.plans.availability import build_listing_calendar
from sellby.plans.stock import STOCK_SOURCES, has_skewed_skus, get_tracked_batches
from sellby.policy import DEFAULT_POLICY, ExpiryPolicy, Policy
from sellby.sources.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of
from sellby.sources.tables import Inputs, Tables

EXPIRY_SOURCES = (
    *STOCK_SOURCES,
    "inbound_item",
    "inventory",
    "product_price",
    "listing_history",
    "order_line",
)

REPORT_SCHEMA = schema_of(
    alert=STRING,
    amount_to_clear=BIGINT,
    discount=BIGINT,
    doi=DOUBLE,
    days_left=BIGINT,
    last_ship_date=DATE,
    running_total=BIGINT,
    booking=BIGINT,
    org=BIGINT,
    warehouse=STRING,
    physical_warehouse=STRING,
    sku=BIGINT,
    name=STRING,
    name_en=STRING,
    department=STRING,
    category=STRING,
    sub_category=STRING,
    status=STRING,
    tier=STRING,
    quantity=BIGINT,
    run_rate=DOUBLE,
    shelf_life=BIGINT,
    receiving_days=BIGINT,
    outbound_days=BIGINT,
    received_date=DATE,
    owner=STRING,
    cost=DOUBLE,
    base_price=DOUBLE,
    avg_cost=DOUBLE,
    gross_margin=DOUBLE,
    available_qty=BIGINT,
)

ALERT_LIST_COLUMNS = [
    "alert",
    "discount",
    "doi",
    "days_left",
    "last_ship_date",
    "amount_to_clear",
    "org",
    "sku",
    "name",
    "name_en",
    "department",
    "quantity",
    "run_rate",
    "shelf_life",
    "receiving_days",
    "outbound_days",
    "received_date",
]

# A batch is scored once for each SKU master row of its org and each day with bookings.
_SCORED_ROW_KEY = [*BATCH_KEY, "inventory_warehouse_id", "booking_day"]


@dataclass
class ExpiryPlan:
    """Lazily built stages of an expiry control run. Assign a materialized copy to a stage to reuse it downstream."""

    tables: Tables
    as_of: RunClock
    policy: ExpiryPolicy = DEFAULT_POLICY.expiry

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data: Inputs,
        as_of: RunClock,
        policy: Policy = DEFAULT_POLICY,
    ) -> ExpiryPlan:
        return cls(Tables.of(spark, data), as_of, policy.expiry)

    @cached_property
    def batches(self) -> DataFrame:
        """Chilled batches that can still ship and were not recently restocked."""
        cutoff = F.col("cutoff_epoch")
        receipts = stock.latest_receipt(self.tables["inbound_item"])
        return (
            get_tracked_batches(self.tables, self.policy.stock)
            .transform(stock.filter_shippable, self.as_of)
            .transform(
                stock.filter_settled_receipts,
                receipts,
                self.as_of,
                self.policy.settling_days,
            )
            .select(
                *BATCH_KEY,
                "quantity",
                "expiry_date",
                dates.days_left(cutoff, self.as_of).alias("days_left"),
                dates.last_ship_date(cutoff, F.col("time_zone")).alias(
                    "last_ship_date"
                ),
                "received_date",
                "shelf_life",
                "receiving_days",
                "outbound_days",
            )
        )

    @cached_property
    def crowded(self) -> bool:
        return has_skewed_skus(self.tables, self.policy.stock)

    @cached_property
    def master(self) -> DataFrame:
        sources = self.tables.open(
            "inventory", "product", "warehouse_dim", "product_price"
        )
        return catalog.sku_master(*sources, self.policy.assortment)

    @cached_property
    def warehouses(self) -> DataFrame:
        return catalog.get_active_warehouses(self.tables["warehouse_dim"])

    @cached_property
    def listed_stock(self) -> DataFrame:
        return stock.attach_sku_master(self.batches, self.warehouses, self.master)

    @cached_property
    def sales(self) -> DataFrame:
        order_lines = self.tables["order_line"]
        return demand.daily_sales(
            order_lines, self.as_of, self.policy.assortment, self.policy.run_rate_days
        )

    @cached_property
    def sales_with_availability(self) -> DataFrame:
        first_day = self.as_of.day(-self.policy.run_rate_days)
        calendar = build_listing_calendar(
            self.tables, first_day, self.policy.snapshots_after
        )
        return availability.sales_with_availability(self.sales, calendar)

    @cached_property
    def bookings(self) -> DataFrame:
        bookings = demand.daily_bookings(
            self.tables["order_line"], self.as_of, self.policy.assortment
        )
        return (
            demand.collapse_booking_days(bookings)
            if self.policy.collapse_booking_days
            else bookings
        )

    @cached_property
    def observations(self) -> DataFrame:
        in_stock_days = demand.drop_stockout_days(self.sales_with_availability)
        return demand.demand_observations(self.master, in_stock_days)

    @cached_property
    def rates(self) -> DataFrame:
        """The run rates of all listings with sellable stock, whether or not they have a batch."""
        return demand.run_rate(self.observations)

    def with_batches(self, listings: DataFrame) -> DataFrame:
        """Filter to rows whose listing has a batch in an active warehouse."""
        stocked_listings = select_distinct(
            self.batches.join(self.warehouses, "warehouse_id"), *LISTING_KEY
        )
        return listings.join(stocked_listings, LISTING_KEY, "left_semi")

    @property
    def run_rates(self) -> DataFrame:
        """The run rates used to score at least one batch."""
        return self.with_batches(self.rates)

    @cached_property
    def scored(self) -> DataFrame:
        """All batch rows with their alert and discount."""
        self.tables.open(*EXPIRY_SOURCES)
        return (
            demand.attach_demand(self.listed_stock, self.rates, self.bookings)
            .transform(stock.running_net_stock, self.crowded)
            .transform(pricing.raise_expiry_alerts, self.policy)
            .transform(pricing.price_expiry_alerts, self.policy)
        )

    @cached_property
    def discounted(self) -> DataFrame:
        """Scored rows with a positive discount, excluding restricted and exempt SKUs."""
        return (
            keep_positive(self.scored, "discount")
            .withColumn("category_num", category_number(F.col("catalogue_num")))
            .transform(pricing.exclude_restricted, self.policy.restrictions)
            .transform(pricing.exclude_skus, self.tables["exemptions"], "expiry")
        )

    @property
    def report(self) -> DataFrame:
        return expiry_report(self.discounted)


def expiry_report(discounted: DataFrame) -> DataFrame:
    """Build the buyers' report of at-risk batches and batches without demand."""
    return discounted.select(REPORT_SCHEMA.names)


def build_alert_list(report: DataFrame) -> DataFrame:
    """Return the at-risk report rows, which get an offer. Stock without demand is left for the buyer to review."""
    return report.filter(F.col("alert") == AT_RISK).select(ALERT_LIST_COLUMNS)


def expiry_batches(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return shippable chilled batches that were not recently restocked, with the days left to ship them.

    One row per batch. `days_left` counts whole 24-hour periods, and `last_ship_date` is local to the warehouse.
    """
    return ExpiryPlan.of(spark, data, as_of, policy).batches


def sku_master(
    spark: SparkSession, data: Inputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the labels, owner, prices and sellable stock of the chilled assortment, per SKU and warehouse."""
    return ExpiryPlan.of(spark, data, SNAPSHOT_CLOCK, policy).master


def daily_sales(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return units of chilled goods sold per listing and day in the run rate lookback window."""
    return ExpiryPlan.of(spark, data, as_of, policy).sales


def sales_with_availability(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return recent daily sales of chilled goods, repeated for each matching availability snapshot.

    `available` is 0 for a stockout, and null for a day that no snapshot covers.
    """
    return repeat_rows(
        ExpiryPlan.of(spark, data, as_of, policy).sales_with_availability, "snapshots"
    )


def daily_bookings(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return units of chilled goods ordered since yesterday, which count as already committed.

    One row per listing and order day, including pre-orders.
    """
    return ExpiryPlan.of(spark, data, as_of, policy).bookings


def demand_observations(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the daily sales used to compute each run rate, with their weights (`snapshots`)."""
    plan = ExpiryPlan.of(spark, data, as_of, policy)
    return plan.with_batches(plan.observations)


def run_rates(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute mean daily sales of in-stock chilled listings, excluding stockout days.

    One row per listing that has a tracked batch and sellable stock. Only days with orders count as `observations`, so
    the rate overestimates demand for slow sellers; `run_rate_backtest` measures this bias.
    """
    return ExpiryPlan.of(spark, data, as_of, policy).run_rates


def running_net_stock(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the running total of chilled stock net of bookings, earliest expiry first.

    A batch has a row for each warehouse of its org that lists the SKU and for each day with bookings. `running_total`
    is used as the quantity to clear when a SKU has no demand.
    """
    plan = ExpiryPlan.of(spark, data, as_of, policy)
    return stock.running_net_stock(
        demand.attach_bookings(plan.listed_stock, plan.bookings), plan.crowded
    ).select(
        *_SCORED_ROW_KEY,
        "org",
        "physical_warehouse",
        "quantity",
        "available_qty",
        "booking",
        "running_total",
    )


def expiry_alerts(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare days of inventory with days left to ship, and compute the units to clear.

    `doi` is the days of inventory at the run rate. The alert is 'Y' if that exceeds `days_left`, 'N' if not,
    and 'N/A' without a rate. The output has the same grain as `running_net_stock`.
    """
    scored = ExpiryPlan.of(spark, data, as_of, policy).scored
    return scored.select(
        *_SCORED_ROW_KEY,
        "org",
        "days_left",
        "run_rate",
        "doi",
        "alert",
        "amount_to_clear",
    )


def expiry_discounts(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the margin-aware discount of every chilled batch, before exemptions.

    The discount on an at-risk batch grows with its age and surplus. A batch without demand gets a flat discount based
    on its margin tier, and a batch that is not at risk gets 0.
    """
    scored = ExpiryPlan.of(spark, data, as_of, policy).scored
    return scored.select(
        *_SCORED_ROW_KEY,
        "alert",
        "effective_cost",
        "gross_margin",
        "discount",
        "promo_price",
    )


def expiry_control(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the expiry report as a dry run, without writing outputs."""
    return ExpiryPlan.of(spark, data, as_of, policy).report


def expiry_alert_list(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the at-risk chilled batches that will get an offer."""
    return build_alert_list(ExpiryPlan.of(spark, data, as_of, policy).report)


def expiry_control_collapsed_bookings(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the reported batches with bookings summed across days, avoiding a duplicate row per booking day."""
    collapsed_policy = replace(policy.expiry, collapse_booking_days=True)
    return ExpiryPlan(
        Tables.of(spark, data), as_of, collapsed_policy
    ).discounted.select(
        *BATCH_KEY,
        "inventory_warehouse_id",
        "org",
        "alert",
        "quantity",
        "booking",
        "running_total",
        "amount_to_clear",
        "discount",
    )
