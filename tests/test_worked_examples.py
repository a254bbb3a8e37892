"""One hand-computed example per report, covering the boundary conditions of its rules."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest

from sellby import models, reports
from sellby.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SNAPSHOT_CLOCK,
    midnight_epoch,
)
from tests.shop import EXPIRY, NOW, make_shop_tables
from tests.support import values


def make_sale(day, quantity, **overrides):
    return {"order_day": SNAPSHOT_CLOCK.day(day), "quantity": quantity, **overrides}


def make_order_line(epoch, quantity, **overrides):
    return {
        "ordered_at": datetime.fromtimestamp(epoch, UTC),
        "quantity": quantity,
        **overrides,
    }


def make_listing_state(sales_day, available):
    prior_day_clock = SNAPSHOT_CLOCK.shifted(sales_day - 1)
    return {
        "day": SNAPSHOT_CLOCK.day(sales_day),
        "created_at": prior_day_clock.instant,
        "available": available,
    }


def offers(*offer_overrides):
    return [
        {"promotion_id": promotion_id, **overrides}
        for promotion_id, overrides in enumerate(offer_overrides)
    ]


def test_recommendation_changes_reports_deeper_markdown_and_batch_dropped_at_cutoff(
    spark,
):
    """With 11 of 20 days left the initial markdown is 23%, floored to 20%; with 10 days left it is 25%."""
    tables = make_shop_tables(
        spark, stock_batch=[{}, {"expire_epoch": NOW + 2 * SECONDS_PER_DAY}]
    )
    changes = reports.recommendation_changes(spark, tables)
    assert values(changes, "change", "old_discount", "new_discount") == [
        ("deeper", 20, 25),
        ("dropped", 35, None),
    ]


def test_only_escalate_unsold_policy_keeps_marking_down_sku_without_sales(spark):
    comparison = reports.markdown_policy_comparison(
        spark, make_shop_tables(spark, promotion=[{}], order_line=[])
    )
    assert values(comparison, "policy", "offered_rows", "units", "mean_discount") == [
        ("current", 0, 0, None),
        ("ease_fast_sellers", 0, 0, None),
        ("escalate_unsold", 1, 100, 30),
    ]


def test_cost_rollup_counts_batch_with_two_costs_once_at_deeper_discount(spark):
    rollup = reports.markdown_cost_rollup(
        spark, make_shop_tables(spark, cost_history=[{}, {"avg_cost": 8.0}])
    )
    levels = [("department", 1, "13"), ("org", 1, None), ("total", None, None)]
    assert values(rollup) == [(*level, 1, 1, 100, 1_000, 250) for level in levels]


def test_slow_seller_discount_increases_ten_points_per_run_until_cap(spark):
    path = reports.markdown_path(spark, make_shop_tables(spark))
    assert values(path, "start_discount", "runs", "final_discount", "capped_run") == [
        (25, 10, 75, 5)
    ]


def test_closed_weekdays_remove_only_the_main_slot(spark):
    tables = make_shop_tables(
        spark, warehouse_dim=[{"org": 17, "map_org": 17}], product_price=[{"org": 17}]
    )
    plan = values(
        reports.weekly_offer_plan(spark, tables), "slot", "offer_date", "units"
    )
    assert [
        (day.strftime("%a"), units) for slot, day, units in plan if slot == "main"
    ] == [
        ("Sun", 31),
        ("Mon", 31),
        ("Wed", 31),
    ]
    assert len(plan) == 3 + 7 + 7


@pytest.mark.parametrize(("sellable", "overcommitted"), [(153, False), (152, True)])
def test_offers_are_overcommitted_only_above_sellable_stock(
    spark, sellable, overcommitted
):
    result = reports.offer_overcommit(
        spark, make_shop_tables(spark, inventory=[{"available_qty": sellable}])
    )
    assert values(result) == [(1, 1, 103, 50, sellable, 10, 25, True, overcommitted)]


def test_overlapping_or_adjacent_offers_do_not_double_count_duration_or_sales(spark):
    start = NOW - 10 * SECONDS_PER_DAY
    spans = [(0, 2), (1, 3), (3, 4)]
    periods = offers(
        *(
            {
                "start_epoch": start + a * SECONDS_PER_DAY,
                "end_epoch": start + b * SECONDS_PER_DAY,
            }
            for a, b in spans
        )
    )
    lines = [
        make_order_line(start + SECONDS_PER_DAY, 5),
        make_order_line(start + 3 * SECONDS_PER_DAY, 3),
        make_order_line(start + 4 * SECONDS_PER_DAY, 30),
    ]
    uplift = reports.promotion_uplift(
        spark, make_shop_tables(spark, promotion=periods, order_line=lines)
    )
    assert values(uplift) == [(1, 1, 4 * SECONDS_PER_DAY, 8, 30, pytest.approx(2))]


def test_markdown_episode_ends_only_when_gap_exceeds_36_hours(spark):
    slots = [
        (0, 10.0),
        (0, 20.0),
        (36 * SECONDS_PER_HOUR, 30.0),
        (37 * SECONDS_PER_HOUR, 25.0),
        (73 * SECONDS_PER_HOUR + 1, 40.0),
    ]
    promotions = offers(
        *(
            {"start_epoch": start, "discount_pct": discount, "reason": " CLEARANCE"}
            for start, discount in slots
        )
    )
    episodes = reports.markdown_episodes(
        spark, make_shop_tables(spark, promotion=promotions)
    )
    assert values(episodes) == [
        (1, 0, 37 * SECONDS_PER_HOUR, 3, 20, 25, 1, 1),
        (1, *[73 * SECONDS_PER_HOUR + 1] * 2, 1, 40, 40, 0, 0),
    ]


def test_forecast_rounds_half_up_and_is_scored_over_seven_days(spark):
    week = {"week_start": SNAPSHOT_CLOCK.day(-11)}
    lines = [
        make_sale(-12, 99),
        make_sale(-11, 10),
        make_sale(-5, 4),
        make_sale(-4, 99),
    ]
    tables = make_shop_tables(
        spark, forecast=[week, {**week, "sold_this_week": 7}, {}], order_line=lines
    )
    assert values(reports.forecast_accuracy(spark, tables)) == [
        (1, SNAPSHOT_CLOCK.day(-11), 1, 21, 14, 7, 0.5)
    ]


def test_orders_after_utc_midnight_map_to_previous_local_evening(spark):
    saturday = midnight_epoch(SNAPSHOT_CLOCK.day())
    lines = [
        make_order_line(saturday - 1, 2),
        make_order_line(saturday, 5),
        make_order_line(saturday + SECONDS_PER_HOUR - 1, 1),
    ]
    profile = reports.hourly_demand_profile(
        spark, make_shop_tables(spark, order_line=lines)
    )
    assert values(profile) == [(1, 4, 16, 1, 2, 0.25), (1, 4, 17, 1, 6, 0.75)]


def test_day_with_unknown_availability_ends_stockout_and_adds_no_lost_sales(spark):
    states = [
        make_listing_state(-9, 0),
        make_listing_state(-8, 0),
        make_listing_state(-7, None),
        make_listing_state(-6, 0),
        make_listing_state(-6, 1),
        make_listing_state(-5, 1),
        make_listing_state(-4, 1),
    ]
    tables = make_shop_tables(
        spark,
        listing_history=states,
        order_line=[make_sale(-8, 2), make_sale(-7, 99), make_sale(-5, 10)],
    )
    assert values(
        reports.stockout_spells(spark, tables), "first_day", "days", "recovered"
    ) == [
        (SNAPSHOT_CLOCK.day(-9), 2, False),
        (SNAPSHOT_CLOCK.day(-6), 1, True),
    ]
    assert values(reports.lost_sales(spark, tables)) == [(1, 1, 3, 2, 2, 10, 13)]


def test_stock_age_profile_bucket_boundaries(spark):
    cutoff = NOW + 2 * SECONDS_PER_DAY
    expiries = [
        0,
        NOW,
        cutoff,
        cutoff + 3 * SECONDS_PER_DAY - 1,
        cutoff + 3 * SECONDS_PER_DAY,
        cutoff + 31 * SECONDS_PER_DAY - 1,
        cutoff + 31 * SECONDS_PER_DAY,
    ]
    tables = make_shop_tables(
        spark,
        stock_batch=[
            {"location_no": str(n), "expire_epoch": expiry}
            for n, expiry in enumerate(expiries, 1)
        ],
        stock_balance=[{"location_no": str(n), "quantity": n} for n in range(1, 8)],
    )
    assert values(reports.stock_age_profile(spark, tables)) == [
        (101, 2, 7, 1, 2, 3, 4, 5, 6, 7)
    ]


def test_inventory_reconciliation_classifies_all_outcomes(spark):
    inventory = [
        {"sku": sku, "available_qty": units}
        for sku, units in enumerate([5, None, 100, 101, 99], 1)
    ]
    balances = [{"sku": sku, "allocated_qty": 7} for sku in (0, 2, 3, 4, 5)]
    reconciled = reports.inventory_reconciliation(
        spark, make_shop_tables(spark, inventory=inventory, stock_balance=balances)
    )
    outcomes = [
        "only_balance",
        "only_inventory",
        "unknown",
        "match",
        "oversold",
        "hidden",
    ]
    assert values(reconciled, "sku", "outcome") == list(enumerate(outcomes))


def test_audit_reports_overcounted_shared_location_and_uncounted_null_location(spark):
    batches = [{}, {}, {"expire_epoch": EXPIRY + 1}, {"location_no": None}]
    tables = make_shop_tables(
        spark,
        stock_batch=batches,
        stock_balance=[{}, {"allocated_qty": None}, {"location_no": None}],
    )
    assert values(reports.shared_location_audit(spark, tables)) == [
        (1, 101, None, 100, 0, 0, -100),
        (1, 101, "A", 100, 3, 2, 200),
    ]


def test_receipt_is_short_dated_one_second_below_threshold(spark):
    shelf_lives = [15 * SECONDS_PER_DAY, 15 * SECONDS_PER_DAY - 1]
    receipts = [
        {"expire_epoch": NOW - 9 * SECONDS_PER_DAY + shelf_life}
        for shelf_life in shelf_lives
    ] + [{"expire_epoch": 0}]
    result = reports.short_dated_receipts(
        spark, make_shop_tables(spark, inbound_item=receipts)
    )
    assert values(result) == [(101, date(2022, 7, 19), 2, 1, 100, 14.5)]


def test_exempt_batch_is_reported_with_withheld_markdown(spark):
    withheld = reports.withheld_markdowns(
        spark, make_shop_tables(spark, product=[{"exempt_from": "clearance"}])
    )
    assert values(withheld, "reason", "withheld_discount", "stock_cost") == [
        ("exempt", 25, 600)
    ]


def test_first_demand_interval_is_measured_from_start_of_five_week_window(spark):
    lines = [
        make_sale(-36, 99),
        make_sale(-32, 10),
        make_sale(-20, 3),
        make_sale(-20, -3),
        make_sale(-18, 20),
    ]
    (rates,) = values(
        models.intermittent_demand_rates(
            spark, make_shop_tables(spark, order_line=lines)
        )
    )
    assert rates == pytest.approx((1, 1, 2, 11, 5, 2.2))


def test_elasticity_counts_only_discounts_active_at_2330_utc(spark):
    sample_epoch = midnight_epoch(SNAPSHOT_CLOCK.day(-1)) - SECONDS_PER_HOUR // 2
    periods = offers(
        {"start_epoch": sample_epoch, "end_epoch": sample_epoch + 1},
        {"start_epoch": sample_epoch + 1, "end_epoch": sample_epoch + SECONDS_PER_DAY},
    )
    slopes = models.discount_elasticity(
        spark, make_shop_tables(spark, promotion=periods)
    )
    assert values(slopes) == [("1301", 1, 1, pytest.approx(math.log(6) / 0.2))]
