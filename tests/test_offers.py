"""Tests for offer scheduling and region mapping."""

from __future__ import annotations

from datetime import date

from sellby.operators import offers
from sellby.policy import DEFAULT_POLICY, SLOT_RULES
from tests.support import make_df, values

RULES = DEFAULT_POLICY.offers
WEEK = [date(2022, 8, day) for day in range(1, 8)]
SATURDAY = date(2022, 7, 30)


def recommendations(spark, orgs, quantities=(100,)):
    base_schema = "org long, qty_to_clear long, sku long, discount long, floor_price double, price_priority string"
    rows = [
        (org, quantity, 1, 25, 0.0, "N", "R") for org in orgs for quantity in quantities
    ]
    return make_df(spark, f"{base_schema}, storage_type string", rows)


def test_promotion_calendar_builds_four_daily_slots(spark):
    calendar_df = offers.promotion_calendar(
        recommendations(spark, [1]), date(2022, 7, 31), RULES
    )
    assert values(
        calendar_df,
        "start_time",
        "end_time",
        "slot",
        "is_lighting_deal",
        "limit_quantity",
    ) == [
        ("2022-07-31 12:00:00", "2022-07-31 12:59:00", "main", "Y", 31),
        ("2022-07-31 13:00:00", "2022-07-31 18:59:00", "afternoon", "N", 21),
        ("2022-07-31 19:00:00", "2022-07-31 23:59:00", "evening", "Y", 40),
        ("2022-07-31 23:59:59", "2022-08-01 10:59:59", "overnight", "N", 11),
    ]


def test_slot_limits_round_half_to_even_and_may_be_zero(spark):
    slots_df = offers.expand_slots(
        recommendations(spark, [1], [1, 15, 25]), SLOT_RULES, [SATURDAY]
    )
    limits = [
        limit
        for *_, limit in values(
            slots_df, "qty_to_clear", "start_time", "limit_quantity"
        )
    ]
    assert limits == [1, 1, 0, 1, 5, 4, 6, 3, 9, 6, 10, 3]


def test_closed_weekdays_remove_only_main_slot(spark):
    slots_df = offers.expand_slots(
        recommendations(spark, [7, 15, 17, 23, 99]), SLOT_RULES, WEEK
    )
    open_days = {}
    for org, slot, day in values(slots_df, "org", "slot", "offer_date"):
        open_days.setdefault((org, slot), []).append(f"{day:%a}")
    assert open_days.pop((15, "main")) == ["Mon", "Wed", "Thu", "Sat", "Sun"]
    assert open_days.pop((17, "main")) == ["Mon", "Wed", "Sun"]
    assert open_days.pop((23, "main")) == ["Mon", "Wed", "Thu"]
    non_main_slots = {
        (org, slot) for org in (7, 15, 17, 23) for slot in ("afternoon", "overnight")
    }
    assert set(open_days) == non_main_slots | {(7, "main"), (99, "main")}
    assert all(len(days) == 7 for days in open_days.values())


def test_org_can_map_to_multiple_regions_or_none(spark):
    deals_df = offers.flash_deal_rows(
        recommendations(spark, [7, 12, 17, 23, 25]), SATURDAY, RULES
    )
    assert values(
        offers.fan_out_to_regions(deals_df, RULES.regions), "region", "sales_org_id"
    ) == [
        ("FL", 23),
        ("MA", 12),
        ("NY", 7),
    ]


def test_expiry_offer_window_can_be_overridden(spark):
    alerts_df = make_df(
        spark,
        "org long, sku long, discount long, amount_to_clear long",
        [(1, 2, 10, 50)],
    )
    default_upload_df = offers.expiry_upload(alerts_df, SATURDAY, RULES)
    assert values(default_upload_df) == [
        (
            1,
            2,
            10,
            1.0,
            5,
            "2022-07-30 00:01:00",
            "2022-08-01 23:59:00",
            "Y",
            "N",
            "Expiring Control",
            50,
        )
    ]
    window = ("2022-08-03 08:00:00", "2022-08-03 20:00:00")
    assert values(
        offers.expiry_upload(alerts_df, SATURDAY, RULES, window),
        "start_time",
        "end_time",
    ) == [window]
