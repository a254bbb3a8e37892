"""Clearance: mark down batches inside their reminder window, and escalate markdowns with low sell-through."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import days_to_ship
from sellby.functions.risk import cover_days
from sellby.keys import BATCH_KEY, LISTING_KEY
from sellby.operators import catalog, demand, pricing, stock
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct, keep_positive
from sellby.plans.stock import STOCK_SOURCES, get_tracked_batches
from sellby.policy import DEFAULT_POLICY, ClearancePolicy, Policy
from sellby.sources.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of
from sellby.sources.tables import Inputs, Tables

CLEARANCE_SOURCES = (
    *STOCK_SOURCES,
    "forecast",
    "product_price",
    "inventory",
    "cost_history",
    "order_line",
    "promotion",
)

_LISTED_BATCH_KEY = ["sku", "warehouse_id", "org", "expire_epoch"]

RESULT_SCHEMA = schema_of(
    run_date=DATE,
    sku=BIGINT,
    warehouse_id=BIGINT,
    org=BIGINT,
    expire_epoch=BIGINT,
    sku_name=STRING,
    expiry_date=DATE,
    days_to_ship=BIGINT,
    storage_type=STRING,
    category_num=BIGINT,
    quantity=BIGINT,
    booking=BIGINT,
    qty_to_clear=BIGINT,
    base_price=DOUBLE,
    effective_cost=DOUBLE,
    gross_margin=DOUBLE,
    reported_sell_through=DOUBLE,
    discount=BIGINT,
    promo_price=DOUBLE,
    shelf_price=DOUBLE,
    markdown_margin=DOUBLE,
    floor_price=DOUBLE,
    price_class=STRING,
    price_priority=STRING,
)


@dataclass
class ClearancePlan:
    """Lazily built stages of a clearance run. Assign a materialized copy to a stage to reuse it downstream."""

    tables: Tables
    as_of: RunClock
    policy: ClearancePolicy = DEFAULT_POLICY.clearance

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data: Inputs,
        as_of: RunClock,
        policy: Policy = DEFAULT_POLICY,
    ) -> Self:
        return cls(Tables.of(spark, data), as_of, policy.clearance)

    @cached_property
    def pool(self) -> DataFrame:
        """Batches that have entered their reminder window and can still be shipped."""
        return stock.filter_reminder_window(
            get_tracked_batches(self.tables, self.policy.stock), self.as_of
        ).select(
            *BATCH_KEY,
            "storage_class",
            "quantity",
            "shelf_life",
            "reminder_days",
            "outbound_days",
            "cutoff_epoch",
            "expiry_date",
            days_to_ship(F.col("cutoff_epoch"), self.as_of).alias("days_to_ship"),
        )

    @cached_property
    def names(self) -> DataFrame:
        """SKU name lookup. Names can be long, so they are joined last to reduce shuffle size."""
        return catalog.get_sku_names(self.tables["product"])

    @cached_property
    def offerable(self) -> DataFrame:
        """SKUs that are not exempt from clearance, with their name, segment and price floor."""
        if not any(map(self.tables.is_given, ("exemptions", "price_floors"))):
            products = self.tables["product"].filter(
                ~F.col("exempt_from").eqNullSafe("clearance")
            )
            return catalog.get_sku_names(products, "segment", "floor_price").fillna(
                0.0, ["floor_price"]
            )
        sku_names = catalog.get_sku_names(self.tables["product"], "segment")
        eligible_skus = pricing.exclude_skus(
            sku_names, self.tables["exemptions"], "clearance"
        )
        return pricing.attach_price_floor(eligible_skus, self.tables["price_floors"])

    @cached_property
    def prices(self) -> DataFrame:
        sources = self.tables.open(
            "forecast", "product", "warehouse_dim", "product_price"
        )
        return catalog.get_forecasts_with_prices(
            *sources, self.policy.assortment, self.as_of
        )

    @cached_property
    def costs(self) -> DataFrame:
        return catalog.inventory_latest_cost(
            *self.tables.open("inventory", "cost_history")
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Each listing's booking and trailing sales."""
        measures = demand.trailing_aggregates(self.as_of)
        return demand.aggregate_bookings_and_sales(
            self.tables["order_line"], self.as_of, demand.LONG_WINDOW_DAYS, *measures
        )

    @cached_property
    def latest_offers(self) -> DataFrame:
        return catalog.latest_offers(self.tables["promotion"], self.as_of)

    @property
    def bookings(self) -> DataFrame:
        return demand.delivery_bookings(self.tables["order_line"], self.as_of)

    @property
    def sales(self) -> DataFrame:
        return demand.trailing_sales(self.tables["order_line"], self.as_of)

    @property
    def previous(self) -> DataFrame:
        return catalog.previous_discount(
            *self.tables.open("promotion", "product_price"), self.as_of
        )

    def _enrich(self, batches: DataFrame, listings: DataFrame) -> DataFrame:
        return pricing.enrich_clearance(batches, listings, self.costs)

    def _candidates_with(self, listings: DataFrame) -> DataFrame:
        return (
            stock.map_pool_to_orgs(self.pool, self.tables["warehouse_map"])
            .transform(self._enrich, keep_positive(listings, "base_price"))
            .transform(pricing.quantity_to_clear)
            .transform(keep_positive, "qty_to_clear")
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Pool batches that are priced, sellable and not fully booked."""
        return self._candidates_with(
            self.prices.join(self.bookings, LISTING_KEY, "left")
        )

    @cached_property
    def scored(self) -> DataFrame:
        """Candidates with their raw discount. Listing-level data is combined first, then joined to the batches once."""
        self.tables.open(*CLEARANCE_SOURCES)
        listings = pricing.attach_history(self.prices, self.orders, self.latest_offers)
        return pricing.score_markdowns(self._candidates_with(listings), self.policy)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Recommended markdowns, including all input and intermediate columns."""
        return (
            pricing.finalize_discount(self.scored, self.policy)
            .transform(pricing.exclude_restricted, self.policy.restrictions)
            .transform(join_lookup, self.offerable, ["sku"])
            .transform(pricing.price_markdowns)
            .withColumn("run_date", F.lit(self.as_of.run_date))
        )


class AggregatedClearancePlan(ClearancePlan):
    """Pre-aggregated variant of `ClearancePlan` for summary reports.

    The base plan emits one row per batch, forecast and cost. Here, rows of a batch with the same margin, and
    therefore the same discount, are collapsed into one row with their count in `copies`. The aggregation runs
    before the join to the batches to avoid fan-out.
    """

    def _enrich(self, batches: DataFrame, listings: DataFrame) -> DataFrame:
        warehouses = stock.mapped_warehouses(self.tables["warehouse_map"])
        margins = pricing.get_distinct_margins(listings, self.costs, warehouses)
        return join_lookup(batches, margins, [*LISTING_KEY, "inventory_id"])

    @cached_property
    def offered(self) -> DataFrame:
        """Recommendations grouped by offer columns. Batches that produce identical offers are counted in `copies`."""
        group_columns = [
            *LISTING_KEY,
            "discount",
            "qty_to_clear",
            "floor_price",
            "price_priority",
            "storage_type",
        ]
        return self.recommendations.groupBy(group_columns).agg(
            F.sum("copies").alias("copies")
        )

    def batch_markdowns(self, *columns: str) -> DataFrame:
        """Return the maximum discount per recommended batch, with `columns`, which must be constant per batch."""
        return self.recommendations.groupBy(*BATCH_KEY, *columns).agg(
            F.max("discount").alias("discount")
        )


def clearance_pool(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return batches that have entered their reminder window and can still be shipped.

    One row per batch in an active warehouse. `days_to_ship` counts UTC calendar days, and is 0 on the last day.
    """
    plan = ClearancePlan.of(spark, data, as_of, policy)
    return plan.pool.join(plan.names, "sku").select(
        *BATCH_KEY, "sku_name", *plan.pool.drop(*BATCH_KEY).columns
    )


def price_forecast(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return this week's daily sales forecast with list price and cost for the clearance assortment.

    One row per listing and distinct forecast. Listings without a forecast are not priced for clearance.
    """
    return catalog.price_forecast(ClearancePlan.of(spark, data, as_of, policy).prices)


def inventory_latest_cost(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return sellable stock for the SKUs in the pool, with the average cost on the latest costing date.

    One row per SKU, warehouse and distinct cost on that date. Items with no cost record on that date have a null cost.
    """
    plan = ClearancePlan.of(spark, data, as_of, policy)
    return stock.restrict_to_candidates(plan.costs, plan.pool)


def trailing_sales(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return units sold and days with purchases over the trailing two- and four-day windows.

    One row per listing with a paid order line in the last two days. Today is excluded because it is incomplete.
    """
    return ClearancePlan.of(spark, data, as_of).sales


def previous_discounts(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return each listing's latest discount, the only clearance state carried between runs.

    One row per listing with an offer that starts after the beginning of yesterday, regardless of the offer's reason.
    """
    return ClearancePlan.of(spark, data, as_of).previous


def delivery_bookings(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return units due for delivery from yesterday onward, which clearance treats as already sold."""
    return ClearancePlan.of(spark, data, as_of).bookings


def clearance_candidates(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return pool batches with a positive quantity to clear, enriched with org, price, cost and bookings.

    One row per batch, listing forecast and sellable inventory cost. `qty_to_clear` is the batch quantity minus
    the listing's full booking, and `gross_margin` is a percentage of the base price.
    """
    plan = ClearancePlan.of(spark, data, as_of, policy)
    return plan.candidates.join(plan.names, "sku").select(
        *_LISTED_BATCH_KEY,
        "sku_name",
        "expiry_date",
        "days_to_ship",
        "shelf_life",
        "reminder_days",
        "outbound_days",
        "storage_type",
        "category_num",
        "price_code",
        "daily_rate",
        "available_qty",
        "quantity",
        "booking",
        "qty_to_clear",
        "base_price",
        "effective_cost",
        "gross_margin",
    )


def first_markdowns(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return initial discounts for batches without a recent one, giving up more margin as the cutoff approaches.

    One row per candidate. `window_fraction` is the remaining fraction of the reminder window. `raw_discount` is
    uncapped, and is offered only if it is positive.
    """
    scored = ClearancePlan.of(spark, data, as_of, policy).scored
    return scored.filter(F.col("previous_discount").isNull()).select(
        *_LISTED_BATCH_KEY,
        "days_to_ship",
        "qty_to_clear",
        "gross_margin",
        "window_fraction",
        "raw_discount",
    )


def escalated_markdowns(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return previous discounts, escalated in steps where projected sell-through is too low.

    One row per candidate with a recent offer. `window_days` identifies the trailing window used for the sales rate.
    With no sales in the last two days, `sell_through` is null and `raw_discount` is 0, which ends the markdown.
    """
    scored = ClearancePlan.of(spark, data, as_of, policy).scored
    return scored.filter(F.col("previous_discount").isNotNull()).select(
        *_LISTED_BATCH_KEY,
        "days_to_ship",
        "qty_to_clear",
        "previous_discount",
        "step",
        "window_days",
        "sell_through",
        "raw_discount",
    )


def forecast_cover(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each candidate's days of cover at the forecast sales rate with the days left to ship it.

    One row per batch and distinct forecast rate. `cover_days` is null when the rate is 0.
    """
    plan = ClearancePlan.of(spark, data, as_of, policy)
    # Costs and weekly sales figures are not needed here, so remove them to avoid join fan-out.
    plan.costs = plan.tables["inventory"].withColumn("avg_cost", F.lit(None))
    plan.prices = plan.prices.drop("sold_this_week", "sold_last_week").distinct()
    days_of_cover = cover_days(F.col("qty_to_clear"), F.col("daily_rate"))
    return select_distinct(
        plan.candidates, *BATCH_KEY, "daily_rate", "org", "qty_to_clear", "days_to_ship"
    ).withColumns(
        {
            "cover_days": days_of_cover,
            "outlasts_window": days_of_cover > F.col("days_to_ship"),
        }
    )


def clearance_markdown(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the clearance result as a dry run, without writing outputs."""
    return ClearancePlan.of(spark, data, as_of, policy).recommendations.select(
        RESULT_SCHEMA.names
    )
