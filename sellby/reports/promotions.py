"""Reports on previously uploaded offers."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import (
    SECONDS_PER_DAY,
    HISTORY_DAYS,
    SECONDS_PER_HOUR,
    SNAPSHOT_CLOCK,
    RunClock,
    midnight_epoch,
)
from sellby.functions.dates import epoch_day, instant
from sellby.functions.numeric import clamp_non_negative, total
from sellby.functions.prices import charm_price, promo_price
from sellby.keys import LISTING_KEY
from sellby.operators.catalog import get_list_prices, attach_listing_keys
from sellby.operators.demand import filter_order_window
from sellby.operators.intervals import (
    SKEW_THRESHOLD,
    crowded_keys,
    range_join,
    find_overlapping_pairs,
    sum_over_periods,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import select_distinct, keep_positive
from sellby.policy import DEFAULT_POLICY, OfferPolicy, Policy
from sellby.sources.tables import Inputs, Tables, read_table
from sellby.workspace import run_in_parallel, materialize

NO_ORDER_LIMIT = 2**63 - 1
EPISODE_GAP = 36 * SECONDS_PER_HOUR
# The largest epoch second that a timestamp can represent.
_MAX_EPOCH = 2**63 // 1_000_000

# Offers with the same values in these columns have the same sales.
_OFFER_TERM_COLUMNS = [*LISTING_KEY, "start_epoch", "end_epoch", "order_limit"]


def charm_prices(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the customer-facing price of each promotion, rounding .09 endings down to .99."""
    promotion, product_price = Tables.of(spark, data).open("promotion", "product_price")
    price = promo_price(F.col("base_price"), F.col("discount_pct"))
    return promotion.join(get_list_prices(product_price), "price_id").select(
        "promotion_id",
        *LISTING_KEY,
        price.alias("promo_price"),
        charm_price(price).alias("charm_price"),
    )


def overlapping_promotions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find overlapping offers for the same price id and flag conflicting discounts.

    Returns one row per pair overlapping by at least a second, lower promotion id first. Offers with no end are ignored.
    """
    promotion = read_table(spark, data, "promotion")
    offers = promotion.select(
        "promotion_id", "price_id", "start_epoch", "end_epoch", "discount_pct"
    )
    id_columns = ("earlier.promotion_id", "later.promotion_id")
    overlap_start = F.col("later.start_epoch")
    return find_overlapping_pairs(
        offers, "price_id", "promotion_id", "start_epoch", "end_epoch"
    ).select(
        F.least(*id_columns).alias("first_id"),
        F.greatest(*id_columns).alias("second_id"),
        "price_id",
        overlap_start.alias("overlap_start"),
        (F.least("earlier.end_epoch", "later.end_epoch") - overlap_start).alias(
            "overlap_seconds"
        ),
        (~F.col("earlier.discount_pct").eqNullSafe(F.col("later.discount_pct"))).alias(
            "conflicting"
        ),
    )


def _join_orders_to_offers(offer_terms: DataFrame, lines: DataFrame) -> DataFrame:
    """Range-join order lines to active offers and aggregate sales per offer and order."""
    units = total("quantity")
    matched = range_join(
        lines,
        offer_terms,
        LISTING_KEY,
        F.col("second"),
        F.col("start_epoch"),
        F.col("end_epoch"),
    )
    return matched.groupBy(*_OFFER_TERM_COLUMNS, "order_id").agg(
        F.lit(1).alias("orders"),
        units.alias("units"),
        (units > F.col("order_limit")).cast("int").alias("large_orders"),
    )


def _get_single_timestamp_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines for a listing share one `second`, so any offer covers all of them or none."""
    orders = lines.groupBy(*LISTING_KEY, "order_id").agg(
        F.min("second").alias("second"),
        F.max("second").alias("last_second"),
        total("quantity").alias("units"),
    )
    return orders.filter(F.col("second") == F.col("last_second")).drop("last_second")


def _aggregate_orders_by_offer(offer_terms: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate single-timestamp orders into sales per offer, using one timeline per listing and order limit."""
    keys = [*LISTING_KEY, "order_limit"]
    units = F.col("units")
    measures = {
        "orders": F.lit(1),
        "units": units,
        "large_orders": (units > F.col("order_limit")).cast("int"),
    }
    events = join_lookup(orders, select_distinct(offer_terms, *keys), LISTING_KEY)
    return sum_over_periods(
        events,
        offer_terms,
        keys,
        F.col("second"),
        F.col("start_epoch"),
        F.col("end_epoch"),
        **measures,
    )


def _filter_to_offer_range(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Keep lines ordered between the earliest offer start and the latest end. The filter is pushed down to the scan."""
    bounds = offers.agg(F.min("start_epoch"), F.max("end_epoch")).first()
    range_start, range_end = (
        instant(max(-_MAX_EPOCH, min(epoch or 0, _MAX_EPOCH))) for epoch in bounds
    )
    return lines.filter(F.col("ordered_at").between(range_start, range_end))


def add_offer_sales(
    offers: DataFrame, lines: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Add the `orders`, `units` and `large_orders` of each offer.

    Lines are range-joined to active offers. That join would fan out on skewed listings (see `skew_threshold`), so for
    those only the rare orders with multiple timestamps are joined, and the rest are aggregated on a timeline.
    """
    offers = materialize(
        offers.withColumn(
            "order_limit", F.coalesce("max_order_quantity", F.lit(NO_ORDER_LIMIT))
        )
    )
    offer_terms = select_distinct(offers, *_OFFER_TERM_COLUMNS)
    find_skewed_keys = partial(
        crowded_keys,
        offers,
        LISTING_KEY,
        F.col("start_epoch"),
        F.col("end_epoch"),
        skew_threshold,
    )
    lines, skewed_keys = run_in_parallel(
        offers.sparkSession,
        partial(_filter_to_offer_range, lines, offers),
        find_skewed_keys,
    )
    lines = lines.withColumn("second", F.unix_seconds("ordered_at"))
    if skewed_keys is None:
        partial_sales = _join_orders_to_offers(offer_terms, lines)
    else:
        skewed_groups = join_lookup(lines, skewed_keys, LISTING_KEY).groupBy(
            *LISTING_KEY, "order_id", "second"
        )
        skewed_totals = materialize(
            skewed_groups.agg(F.sum("quantity").alias("quantity"))
        )
        single_ts_orders = _get_single_timestamp_orders(skewed_totals)
        multi_ts_lines = join_lookup(
            skewed_totals, single_ts_orders, [*LISTING_KEY, "order_id"], "left_anti"
        )
        non_skewed_lines = join_lookup(
            lines, skewed_keys, LISTING_KEY, "left_anti"
        ).select(multi_ts_lines.columns)
        single_ts_sales = _aggregate_orders_by_offer(
            join_lookup(offer_terms, skewed_keys, LISTING_KEY), single_ts_orders
        )
        partial_sales = _join_orders_to_offers(
            offer_terms, non_skewed_lines.unionByName(multi_ts_lines)
        ).unionByName(single_ts_sales, allowMissingColumns=True)
    measures = ["orders", "units", "large_orders"]
    sales = partial_sales.groupBy(_OFFER_TERM_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return (
        join_lookup(offers, sales, _OFFER_TERM_COLUMNS, "left")
        .fillna(0, measures)
        .drop("order_limit")
    )


def promotion_sales(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the sales during each offer and check them against its quantity limit and per-order limit.

    Returns one row per promotion with a known price. A paid line counts toward every offer active at order time.
    `large_orders` counts orders above the per-order limit, and `units_over_limit` counts units above the offer's limit.
    """
    tables = Tables.of(spark, data)
    promotion, product_price, lines = tables.open(
        "promotion", "product_price", "order_line"
    )
    limit = F.col("limit_quantity")
    units_over_limit = F.when(
        limit.isNotNull(), clamp_non_negative(F.col("units") - limit)
    )
    offers = attach_listing_keys(
        promotion.drop("discount_pct", "is_flash", "reason"), product_price
    )
    return add_offer_sales(offers, filter_order_window(lines)).select(
        "promotion_id",
        *LISTING_KEY,
        "orders",
        "units",
        "large_orders",
        units_over_limit.alias("units_over_limit"),
    )


def split_sales_by_offer(
    offers: DataFrame, lines: DataFrame, range_start: int, range_end: int
) -> DataFrame:
    """Compute each listing's seconds on offer and its promoted and regular units sold between two epochs.

    Offer starts, offer ends and sales are unioned into one timeline, where a running sum tracks the active offers.
    Offers are split at midnight and events pre-aggregated, so a window partition has at most one row per second of a day.
    """
    day = F.col("day")
    start = F.col("start")
    end = F.col("end")
    second = F.col("second")
    boundaries = F.array(
        F.struct(
            F.greatest(start, day * SECONDS_PER_DAY).alias("second"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.least(end, (day + 1) * SECONDS_PER_DAY).alias("second"),
            F.lit(-1).alias("change"),
        ),
    )
    offer_events = (
        offers.filter(F.col("end_epoch") > range_start)
        .withColumn("start", F.greatest("start_epoch", F.lit(range_start)))
        .withColumn("end", F.least("end_epoch", F.lit(range_end)))
        .filter(start < end)
        .withColumn("day", F.explode(F.sequence(epoch_day(start), epoch_day(end - 1))))
        .select(*LISTING_KEY, "day", F.inline(boundaries))
    )
    ordered_at = F.col("ordered_at")
    sales = (
        lines.filter(
            (ordered_at >= instant(range_start)) & (ordered_at < instant(range_end))
        )
        .withColumn("second", F.unix_seconds(ordered_at))
        .select(*LISTING_KEY, epoch_day(second).alias("day"), second, "quantity")
    )
    timeline_window = Window.partitionBy(*LISTING_KEY, day).orderBy(second)
    is_on_offer = F.col("offers") > 0
    return (
        offer_events.unionByName(sales, allowMissingColumns=True)
        .groupBy(*LISTING_KEY, day, second)
        .agg(total("change").alias("change"), F.sum("quantity").alias("units"))
        .withColumns(
            {
                "offers": F.sum("change").over(timeline_window),
                "until": F.lead(second).over(timeline_window),
            }
        )
        .groupBy(LISTING_KEY)
        .agg(
            total(F.col("until") - second, where=is_on_offer).alias("promoted_seconds"),
            total("units", where=is_on_offer).alias("promoted_units"),
            total("units", where=~is_on_offer).alias("regular_units"),
        )
    )


def promotion_uplift(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    days: int = HISTORY_DAYS - 1,
) -> DataFrame:
    """Compute each listing's ratio of discounted to full-price sales rate over the last `days` UTC days.

    Returns one row per listing discounted in that period. Overlapping offers count once. An `uplift` of 2 means twice
    the units per second; it is null if nothing sold at full price.
    """
    tables = Tables.of(spark, data)
    promotion, product_price, lines = tables.open(
        "promotion", "product_price", "order_line"
    )
    range_start = midnight_epoch(as_of.day(-days))
    range_end = midnight_epoch(as_of.day())
    offers = attach_listing_keys(
        keep_positive(promotion, "discount_pct"), product_price
    )
    promoted_seconds = F.col("promoted_seconds")
    promoted_units = F.col("promoted_units")
    regular_units = F.col("regular_units")
    uplift = F.when(
        regular_units > 0,
        (promoted_units / promoted_seconds)
        / (regular_units / (range_end - range_start - promoted_seconds)),
    )
    sales_split = split_sales_by_offer(
        offers, filter_order_window(lines), range_start, range_end
    )
    return keep_positive(sales_split, "promoted_seconds").withColumn("uplift", uplift)


def sessionize_offers(
    offers: DataFrame, max_gap_seconds: int = EPISODE_GAP
) -> DataFrame:
    """Group each price id's offers into episodes, splitting where consecutive starts are over `max_gap_seconds` apart.

    The gap must be at least a day, so offers starting on the same day share an episode. Offers are pre-aggregated
    by day, so the window partitioned by price id only processes one row per day.
    """
    if max_gap_seconds < SECONDS_PER_DAY:
        raise ValueError("episodes are at least a day apart")
    day = epoch_day(F.col("start_epoch"))
    intraday_change = F.col("discount") - F.lag("discount").over(
        Window.partitionBy("price_id", "day").orderBy("start_epoch")
    )
    daily_summary = (
        offers.groupBy("price_id", "start_epoch")
        .agg(F.max("discount_pct").alias("discount"))
        .withColumn("day", day)
        .withColumn("move", intraday_change)
        .groupBy("price_id", "day")
        .agg(
            F.min("start_epoch").alias("first_start"),
            F.max("start_epoch").alias("last_start"),
            F.count("*").alias("slots"),
            F.min_by("discount", "start_epoch").alias("first_discount"),
            F.max_by("discount", "start_epoch").alias("last_discount"),
            F.count_if(F.col("move") > 0).alias("raises"),
            F.count_if(F.col("move") < 0).alias("cuts"),
        )
    )
    price_window = Window.partitionBy("price_id").orderBy("day")
    is_same_episode = (
        F.col("first_start") - F.lag("last_start").over(price_window) <= max_gap_seconds
    )
    interday_change = F.when(
        is_same_episode,
        F.col("first_discount") - F.lag("last_discount").over(price_window),
    )
    return (
        daily_summary.withColumn("move", interday_change)
        .withColumn("episode", F.count_if(F.col("move").isNull()).over(price_window))
        .groupBy("price_id", "episode")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("slots").alias("slots"),
            F.min_by("first_discount", "day").alias("first_discount"),
            F.max_by("last_discount", "day").alias("last_discount"),
            (F.sum("raises") + F.count_if(F.col("move") > 0)).alias("raises"),
            (F.sum("cuts") + F.count_if(F.col("move") < 0)).alias("cuts"),
        )
        .drop("episode")
    )


def filter_clearance_offers(promotion: DataFrame, policy: OfferPolicy) -> DataFrame:
    """Keep promotions whose `reason` matches the clearance reason, ignoring ASCII case and surrounding spaces."""
    return promotion.filter(
        F.col("reason").rlike(rf"(?i)\A *{re.escape(policy.clearance_reason)} *\z")
    )


def markdown_episodes(
    spark: SparkSession, data: Inputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group past clearance offers into episodes to show how far each discount escalated.

    Returns one row per price id and sequence of offers starting at most 36 hours apart. Offers with the same start form
    one slot, at their highest discount. `raises` and `cuts` count the discount increases and decreases between slots.
    """
    offers = filter_clearance_offers(
        read_table(spark, data, "promotion"), policy.offers
    )
    return sessionize_offers(offers.filter(F.col("discount_pct").isNotNull()))
