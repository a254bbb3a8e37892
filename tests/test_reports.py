"""Example-based tests for the reports that evaluate markdown rules and purchasing decisions."""

from __future__ import annotations

from datetime import timedelta

import pytest

from sellby import plans, reports
from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, SNAPSHOT_CLOCK
from tests.shop import EXPIRY, NOW, make_shop_tables
from tests.support import values


def make_sale(day, quantity):
    return {"order_day": SNAPSHOT_CLOCK.day(day), "quantity": quantity}


def test_run_rate_overestimates_threefold_for_sku_sold_every_third_day(spark):
    tables = make_shop_tables(
        spark,
        order_line=[make_sale(day, 6) for day in range(-121, 0, 3)],
        listing_history=[],
    )
    (metrics,) = reports.run_rate_backtest(spark, tables).collect()
    assert (metrics.sales_days, metrics.predictions, metrics.actual_units) == (
        1,
        120,
        240,
    )
    assert (metrics.run_rate_bias, metrics.calendar_rate_bias) == (3, 1)
    assert values(
        reports.run_rate_backtest(spark, tables, history_days=28), "predictions"
    ) == [(28,)]


def test_backtest_excludes_sold_out_days_from_scoring_and_rates(spark):
    sold_out_two_days_ago = {"available": 0}
    tables = make_shop_tables(
        spark,
        order_line=[make_sale(-3, 6), make_sale(-2, 1), make_sale(-1, 3)],
        listing_history=[sold_out_two_days_ago],
    )
    metrics_df = reports.run_rate_backtest(spark, tables)
    assert values(
        metrics_df, "predictions", "run_rate_error", "calendar_rate_error"
    ) == [(1, 3, 0)]


def test_slot_performance_caps_sales_at_limit_and_counts_only_ended_clearance_offers(
    spark,
):
    def make_promotion_row(promotion_id, day, **overrides):
        time_range = {
            "start_epoch": NOW + day * SECONDS_PER_DAY,
            "end_epoch": NOW + day * SECONDS_PER_DAY + 2 * SECONDS_PER_HOUR,
        }
        return {
            "promotion_id": promotion_id,
            "limit_quantity": 4,
            "is_flash": "Y",
            "reason": "Clearance",
            **time_range,
        } | overrides

    offers = [
        make_promotion_row(1, -2),
        make_promotion_row(2, -3, reason=" CLEARANCE"),
        make_promotion_row(3, 0),
        make_promotion_row(4, -2, reason="Weekly"),
    ]
    order_at_offer_end = {
        "ordered_at": SNAPSHOT_CLOCK.shifted(-3).instant + timedelta(hours=2)
    }
    slots_df = reports.slot_performance(
        spark,
        make_shop_tables(spark, promotion=offers, order_line=[{}, order_at_offer_end]),
    )
    assert values(slots_df) == [(1, 8, True, 2, 1, 1, 8, 4, 0.5, 1.0)]


def test_overbought_receipts_uses_sales_from_two_weeks_before_receipt(spark):
    receipt_with_ten_selling_days = {
        "received_epoch": NOW - 9 * SECONDS_PER_DAY,
        "expire_epoch": NOW + 3 * SECONDS_PER_DAY,
    }
    receipts = [
        receipt_with_ten_selling_days,
        {**receipt_with_ten_selling_days, "quantity": 10},
        {"expire_epoch": 0},
    ]
    tables = make_shop_tables(
        spark,
        inbound_item=receipts,
        order_line=[
            make_sale(-24, 99),
            make_sale(-23, 30),
            make_sale(-10, 40),
            make_sale(-9, 99),
        ],
    )
    overbought_df = reports.overbought_receipts(spark, tables)
    assert values(
        overbought_df, "received_units", "units_14d", "excess_units", "excess_cost"
    ) == [(110, 70, 60, 360.0)]


def test_overbought_receipts_evaluates_every_receipt_with_two_weeks_of_order_history(
    spark,
):
    receipts = [
        {
            "received_epoch": NOW + day * SECONDS_PER_DAY,
            "expire_epoch": NOW + (day + 12) * SECONDS_PER_DAY,
        }
        for day in (-107, -106)
    ]
    overbought_df = reports.overbought_receipts(
        spark,
        make_shop_tables(
            spark, inbound_item=receipts, order_line=[make_sale(-120, 70)]
        ),
    )
    assert values(overbought_df, "received_date", "pace_known", "excess_units") == [
        (SNAPSHOT_CLOCK.day(-107), False, None),
        (SNAPSHOT_CLOCK.day(-106), True, 50),
    ]


def make_inventory(batches):
    """Build stock_batch and stock_balance rows from (days left, units) pairs."""
    batch_specs = [
        (
            {"location_no": str(days)},
            NOW + (days + 2) * SECONDS_PER_DAY + SECONDS_PER_HOUR,
            units,
        )
        for days, units in batches
    ]
    return {
        "stock_batch": [
            {**location, "expire_epoch": expiry} for location, expiry, _ in batch_specs
        ],
        "stock_balance": [
            {**location, "quantity": units} for location, _, units in batch_specs
        ],
    }


@pytest.mark.parametrize(
    "batches",
    [[(400, 100)], [(4, 50), (20, 10), (30, 90)], [(2, 5), (25, 200), (90, 1)]],
)
def test_replenishment_limit_is_largest_order_that_adds_no_waste(spark, batches):
    def simulate_waste(ordered_units):
        unit_expiry_days = sorted(
            days
            for days, units in [*batches, (20, ordered_units)]
            for _ in range(units)
        )
        waste_units = 0
        for day in range(401):
            waste_units += unit_expiry_days.count(day)
            unit_expiry_days = [days for days in unit_expiry_days if days > day][5:]
        return waste_units

    tables = make_shop_tables(
        spark, order_line=[make_sale(-2, 70)], **make_inventory(batches)
    )
    limit = reports.replenishment_limits(spark, tables).first().max_order_units
    assert simulate_waste(0) == simulate_waste(limit) < simulate_waste(limit + 1)


def test_forecast_and_cost_revisions_do_not_change_consolidated_limits(spark):
    revisions = {
        "forecast": [{"sold_this_week": n} for n in range(4)],
        "cost_history": [{}, {"avg_cost": 7.0}],
    }
    offers_df = reports.consolidated_offers(spark, make_shop_tables(spark, **revisions))
    actual = values(offers_df, "limit_quantity", "discount_percentage", "merged_offers")
    assert actual == [(limit, 25, 1) for limit in (11, 21, 31, 40)]


def test_each_chilled_batch_is_monitored_or_reported_with_exclusion_reason(spark):
    cases = {
        "watched": {},
        "shelf_life_unchecked": {"product": {"check_shelf_life": None}},
        "other_storage_class": {"product": {"storage_class": 1}},
        "other_category": {"product": {"category_id": 1400, "storage_type": "N"}},
        "unknown_warehouse": {"stock_batch": {"warehouse_id": 9}},
        "unsellable_location": {"stock_batch": {"location_type": 1}},
        "no_balance": {"stock_balance": {"location_no": "a"}},
        "undated": {"stock_batch": {"expire_epoch": 0}},
        "unshippable": {"stock_batch": {"expire_epoch": NOW + 2 * SECONDS_PER_DAY}},
        "no_receipt": {"inbound_item": {"warehouse_id": None}},
        "recently_restocked": {
            "inbound_item": {"received_epoch": NOW - 4 * SECONDS_PER_DAY}
        },
        "dry": {"product": {"storage_class": 1, "storage_type": "N"}},
    }
    table_names = ("product", "stock_batch", "stock_balance", "inbound_item")
    rows_by_table = {
        name: [
            {"sku": sku, **case.get(name, {})}
            for sku, case in enumerate(cases.values())
        ]
        for name in table_names
    }
    tables = make_shop_tables(spark, **rows_by_table)
    assert values(plans.expiry_batches(spark, tables), "sku") == [(0,)]
    assert (
        values(reports.expiry_blind_spots(spark, tables), "sku", "reason")
        == list(enumerate(cases))[1:-1]
    )


def test_projected_waste_does_not_reduce_replenishment_limit(spark):
    tables = make_shop_tables(
        spark, order_line=[make_sale(-2, 70), {**make_sale(-2, 14), "org": 2}]
    )
    limits_df = reports.replenishment_limits(spark, tables)
    assert values(
        limits_df, "org", "usable_units", "waste_units", "cover_days", "max_order_units"
    ) == [
        (1, 50, 50, 10.0, 50),
        (2, 0, 0, 0.0, 20),
    ]


def test_waste_probability_is_share_of_weekly_scenarios_with_waste(spark):
    tables = make_shop_tables(
        spark,
        order_line=[
            make_sale(-1, 70),
            make_sale(-8, 70),
            make_sale(-14, 7),
            make_sale(-15, 35),
            make_sale(-28, -9),
        ],
    )
    scenarios_df = reports.waste_scenarios(spark, tables)
    assert values(
        scenarios_df, "least_waste", "mean_waste", "most_waste", "waste_chance"
    ) == [(0, 50, 100, 0.6)]


def test_markdown_budget_funds_only_at_risk_batches(spark):
    batches = [{"batch_id": n, "expire_epoch": EXPIRY + n} for n in range(3)]
    tables = make_shop_tables(
        spark, stock_batch=batches, order_line=[make_sale(-2, 210)]
    )

    def collect_budget_plan(budget_share):
        plan_df = reports.markdown_budget_plan(spark, tables, budget_share=budget_share)
        return values(
            plan_df,
            "priority",
            "units_at_risk",
            "payback",
            "cumulative_cents",
            "funded",
        )

    assert collect_budget_plan(0.5) == [
        (1, 100, 3, 25_000, True),
        (2, 50, 1.5, 50_000, False),
        (3, 0, 0, 75_000, False),
    ]
    assert [funded for *_, funded in collect_budget_plan(1)] == [True, True, False]
