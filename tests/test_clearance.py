"""Tests for the clearance business rules, varying one input at a time."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock, midnight_epoch
from sellby.plans.clearance import ClearancePlan
from sellby.policy import DEFAULT_POLICY
from sellby.reports.markdowns import classify_batch_outcomes
from tests.shop import EXPIRY, NOW, make_shop_tables
from tests.support import make_df, values


@pytest.fixture
def plan(spark):
    def build_plan(rules=None, **overrides):
        return ClearancePlan(
            make_shop_tables(spark, **overrides),
            SNAPSHOT_CLOCK,
            replace(DEFAULT_POLICY.clearance, **rules or {}),
        )

    return build_plan


def test_discount_is_half_of_margin_at_window_midpoint(plan):
    actual = values(
        plan().recommendations,
        "sku_name",
        "discount",
        "promo_price",
        "shelf_price",
        "markdown_margin",
    )
    assert actual == [("豆腐<br>Tofu", 25, 7.5, 7.49, 20)]


def test_window_includes_reminder_limit_and_excludes_cutoff(plan):
    expiries = [
        None,
        0,
        NOW + 2 * SECONDS_PER_DAY,
        NOW + 2 * SECONDS_PER_DAY + 1,
        NOW + 22 * SECONDS_PER_DAY,
        NOW + 22 * SECONDS_PER_DAY + 1,
    ]
    pool_df = plan(
        stock_batch=[
            {"batch_id": batch_id, "expire_epoch": expiry}
            for batch_id, expiry in enumerate(expiries)
        ]
    ).pool
    assert values(pool_df, "expire_epoch") == [
        (NOW + 2 * SECONDS_PER_DAY + 1,),
        (NOW + 22 * SECONDS_PER_DAY,),
    ]


def test_low_sell_through_increases_discount_by_four_steps(plan):
    assert values(
        plan(promotion=[{}]).recommendations, "reported_sell_through", "discount"
    ) == [(0.48, 30)]


def test_long_window_sell_through_is_used_but_not_reported(plan):
    overrides = {
        "product": [{"reminder_days": 60}],
        "stock_batch": [{"expire_epoch": EXPIRY + 11 * SECONDS_PER_DAY}],
    }
    actual = values(
        plan(promotion=[{}], **overrides).recommendations,
        "sell_through",
        "reported_sell_through",
        "discount",
    )
    assert actual == [(1.03, 0, 20)]


@pytest.mark.parametrize(("escalate", "expected"), [(False, []), (True, [(30,)])])
def test_sku_without_recent_sales_gets_no_markdown_unless_escalated(
    plan, escalate, expected
):
    unsold_plan = plan(
        {"escalate_unsold": escalate},
        promotion=[{}],
        order_line=[{"order_day": SNAPSHOT_CLOCK.day(-3)}],
    )
    assert values(unsold_plan.recommendations, "discount") == expected


def test_previous_discount_is_max_among_latest_starting_offers(plan):
    offers = [
        {"discount_pct": 50.0},
        {"start_epoch": NOW, "discount_pct": 10.0},
        {"start_epoch": NOW},
    ]
    assert values(plan(promotion=offers).previous, "previous_discount") == [(20,)]
    assert plan(
        promotion=[{"start_epoch": midnight_epoch(SNAPSHOT_CLOCK.day(-1))}]
    ).previous.isEmpty()


def test_discount_that_rounds_to_zero_is_retained(plan):
    small_discount_plan = plan(
        promotion=[{"discount_pct": 2.5}], order_line=[{"quantity": 50}]
    )
    assert values(small_discount_plan.recommendations, "discount") == [(0,)]


def test_costs_use_only_global_latest_day_of_cost_history(plan):
    assert values(
        plan(cost_history=[{}, {"sku": 2, "day": SNAPSHOT_CLOCK.day()}]).costs,
        "avg_cost",
    ) == [(None,)]


@pytest.mark.parametrize(
    ("code", "price_code", "kept"),
    [("17", "Turf", 0), ("1704", "Turf", 1), ("17", None, 1)],
)
def test_household_restriction_requires_exact_match(plan, code, price_code, kept):
    restricted_plan = plan(
        product=[{"catalogue_num": code}], product_price=[{"price_code": price_code}]
    )
    assert restricted_plan.recommendations.count() == kept


def test_price_floor_changes_priority_but_not_discount(plan):
    recommendations_df = plan(product=[{"floor_price": 8.0}]).recommendations
    assert values(recommendations_df, "discount", "price_class", "price_priority") == [
        (25, "change", "Y")
    ]


def test_lookup_tables_can_be_overridden_per_run(spark):
    org_prices = [{}, {"price_id": 2, "org": 2}]
    tables = make_shop_tables(
        spark,
        product_price=org_prices,
        warehouse_dim=[{}, {"warehouse_id": 102, "org": 2}],
        forecast=[{}, {"warehouse_id": 102}],
    ).replacing(
        warehouse_map=make_df(
            spark,
            "warehouse_id int, map_org int, inventory_id int",
            [(101, 1, 101), (101, 2, 101)],
        ),
        price_floors=make_df(
            spark, "sku long, floor_price double", [(1, 3.0), (1, 9.0)]
        ),
    )
    assert values(
        ClearancePlan(tables, SNAPSHOT_CLOCK).recommendations, "org", "floor_price"
    ) == [(1, 9), (2, 9)]
    tables_with_exemption = tables.replacing(
        exemptions=make_df(spark, "sku long, exempt_from string", [(1, "clearance")])
    )
    assert ClearancePlan(
        tables_with_exemption, SNAPSHOT_CLOCK
    ).recommendations.isEmpty()


def test_business_date_determines_forecast_week(spark):
    monday_evening = RunClock.parse(
        "2022-08-02T03:00", business_date=SNAPSHOT_CLOCK.day(2)
    )
    assert ClearancePlan(make_shop_tables(spark), monday_evening).prices.count() == 1
    assert ClearancePlan(
        make_shop_tables(spark), RunClock(monday_evening.instant)
    ).prices.isEmpty()


@pytest.mark.parametrize(
    ("changes", "outcome"),
    [
        ({"product": [{"exempt_from": "clearance"}]}, "excluded"),
        ({"product_price": [{"cost": None}]}, "no_discount"),
        ({"warehouse_dim": [{"inventory_id": None}]}, "unmapped"),
        ({"product_price": [{"price": 0.0}]}, "no_price"),
        ({"inventory": [{"available_qty": 0}]}, "not_sellable"),
        (
            {"order_line": [{"delivery_day": SNAPSHOT_CLOCK.day(), "quantity": 100}]},
            "nothing_to_clear",
        ),
    ],
)
def test_classifies_each_no_markdown_reason(plan, changes, outcome):
    assert values(classify_batch_outcomes(plan(**changes)), "outcome") == [(outcome,)]
