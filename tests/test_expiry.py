"""Tests for the expiry control business rules, varying one input at a time."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, midnight_epoch
from sellby.plans.expiry import ExpiryPlan, build_alert_list
from sellby.policy import DEFAULT_POLICY, Restriction
from tests.shop import EXPIRY, NOW, make_shop_tables
from tests.support import values

TWO_BATCHES = [
    {},
    {"batch_id": 2, "location_no": "B", "expire_epoch": EXPIRY + SECONDS_PER_DAY},
]


@pytest.fixture
def plan(spark):
    def build_plan(rules=None, **overrides):
        return ExpiryPlan(
            make_shop_tables(spark, **overrides),
            SNAPSHOT_CLOCK,
            replace(DEFAULT_POLICY.expiry, **rules or {}),
        )

    return build_plan


def test_stock_is_discounted_when_days_of_inventory_exceed_days_left(plan):
    assert values(
        plan().report, "alert", "doi", "days_left", "amount_to_clear", "discount"
    ) == [("Y", 20, 10, 50, 10)]


def test_batches_in_same_location_each_get_full_location_balance(plan):
    batches_df = plan(
        stock_batch=[{}, {"batch_id": 2, "expire_epoch": EXPIRY + SECONDS_PER_DAY}]
    ).batches
    assert values(batches_df, "quantity") == [(100,), (100,)]


def test_balance_with_null_component_is_excluded_from_quantity(plan):
    balances = [{"allocated_qty": 3}, {"allocated_qty": None}]
    assert values(plan(stock_balance=balances).batches, "quantity") == [(103,)]


@pytest.mark.parametrize(
    ("changes", "kept"),
    [
        ({"stock_batch": [{"expire_epoch": NOW + 2 * SECONDS_PER_DAY}]}, 0),
        ({"stock_batch": [{"expire_epoch": NOW + 2 * SECONDS_PER_DAY + 1}]}, 1),
        ({"inbound_item": []}, 0),
        (
            {
                "inbound_item": [
                    {"received_epoch": midnight_epoch(SNAPSHOT_CLOCK.day(-4))}
                ]
            },
            0,
        ),
        (
            {
                "inbound_item": [
                    {"received_epoch": midnight_epoch(SNAPSHOT_CLOCK.day(-4)) - 1}
                ]
            },
            1,
        ),
        ({"inbound_item": [{"received_epoch": NOW}, {"rec_id": 2}]}, 1),
        ({"inbound_item": [{}, {"rec_id": 2, "received_epoch": None}]}, 0),
        ({"warehouse_dim": [{"is_active": 0}]}, 1),
        ({"product": [{"category_id": 1400}]}, 0),
    ],
)
def test_batch_eligibility_filters(plan, changes, kept):
    assert plan(**changes).batches.count() == kept


def test_price_requires_average_cost_record(plan):
    assert values(
        plan(product_price=[{"has_cost_record": False}]).master, "base_price", "cost"
    ) == [(None, None)]


def test_batch_fans_out_to_every_warehouse_in_org(plan):
    warehouses = [{}, {"warehouse_id": 102}]
    scored_df = plan(warehouse_dim=warehouses, inventory=warehouses).scored
    assert values(scored_df, "inventory_warehouse_id", "running_total") == [
        (101, 100),
        (102, 200),
    ]


def test_warehouse_with_null_org_still_joins_to_master_row(plan):
    balances = [{}, {"location_no": "B"}]
    scored_df = plan(
        warehouse_dim=[{"org": None}], stock_batch=TWO_BATCHES, stock_balance=balances
    ).scored
    assert values(scored_df, "name_en", "running_total") == [
        ("Tofu", 100),
        ("Tofu", 100),
    ]


def test_full_booking_is_subtracted_from_every_batch(plan):
    scored_df = plan(
        stock_batch=TWO_BATCHES,
        stock_balance=[{"quantity": 10}, {"location_no": "B", "quantity": 20}],
        order_line=[{"order_day": SNAPSHOT_CLOCK.day(), "quantity": 3}],
    ).scored
    assert values(scored_df, "running_total") == [(7,), (24,)]


@pytest.mark.parametrize(
    ("collapse", "expected"), [(False, [(2, 95 + 98), (5, 95)]), (True, [(7, 93)])]
)
def test_bookings_on_two_days_duplicate_batch_unless_collapsed(
    plan, collapse, expected
):
    orders = [
        {"order_day": SNAPSHOT_CLOCK.day(-1)},
        {"order_day": SNAPSHOT_CLOCK.day(), "quantity": 2},
    ]
    scored_df = plan({"collapse_booking_days": collapse}, order_line=orders).scored
    assert values(scored_df, "booking", "running_total") == expected


def test_run_rate_skips_today_and_sold_out_days_but_counts_preorders(plan):
    units_by_day_offset = {-4: 1000, -3: 4, -2: 100, 0: 1000, 2: 8}
    orders = [
        {"order_day": SNAPSHOT_CLOCK.day(offset), "quantity": units}
        for offset, units in units_by_day_offset.items()
    ]
    run_rates_df = plan(order_line=orders, listing_history=[{"available": 0}]).run_rates
    assert values(run_rates_df, "observations", "run_rate") == [(2, 6)]


def test_pooled_orgs_count_all_sellable_stock(plan):
    assert values(plan({"pooled_stock_orgs": (1,)}).scored, "doi") == [(60,)]


def test_sold_out_sku_is_reported_but_gets_no_offer(plan):
    report_df = plan(inventory=[{"available_qty": 0}]).report
    assert values(report_df, "alert", "discount", "amount_to_clear") == [
        ("N/A", 15, 100)
    ]
    assert build_alert_list(report_df).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [
        {"product_price": [{"cost": None}]},
        {"product_price": [{"price": 0.0}]},
        {"product": [{"exempt_from": "expiry"}]},
        {
            "product_price": [{"price_code": "Turf"}],
            "rules": {"restrictions": (Restriction(1301, "Turf"),)},
        },
    ],
)
def test_report_excludes_unpriceable_exempt_and_restricted_products(plan, changes):
    assert plan(**changes).report.isEmpty()
