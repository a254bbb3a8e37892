"""Example-based and property-based tests for the scalar column functions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock
from sellby.functions import dates, discounts, labels, prices, risk
from sellby.operators.catalog import forecast_daily_rate
from sellby.policy import DEFAULT_POLICY
from tests.support import make_df

CLEARANCE = DEFAULT_POLICY.clearance
EXPIRY = DEFAULT_POLICY.expiry


@pytest.fixture(scope="module")
def evaluate(spread_spark):
    """Evaluate a column function on rows of the given types, with a session time zone far from UTC."""

    def evaluate_column_fn(column_fn, dtypes, *cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = make_df(
            spread_spark,
            schema,
            [case if isinstance(case, tuple) else (case,) for case in cases],
        )
        return [
            row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
        ]

    return evaluate_column_fn


def epoch(text):
    return RunClock.parse(text).epoch


def test_shelf_life_dates(evaluate):
    expiry = epoch("2022-08-05T03:00")
    tz = "America/Los_Angeles"
    cutoff = expiry - 2 * SECONDS_PER_DAY
    cases = (expiry, tz), (0, tz), (None, tz)
    assert evaluate(dates.local_expiry_date, "long string", *cases) == [
        date(2022, 8, 4),
        None,
        None,
    ]
    assert evaluate(dates.last_ship_date, "long string", (cutoff, tz)) == [
        date(2022, 8, 1)
    ]
    assert evaluate(
        lambda ts: dates.days_left(ts, SNAPSHOT_CLOCK),
        "long",
        cutoff,
        SNAPSHOT_CLOCK.epoch - 1,
    ) == [3, -1]
    assert evaluate(
        lambda ts: dates.days_to_ship(ts, SNAPSHOT_CLOCK),
        "long",
        cutoff,
        SNAPSHOT_CLOCK.epoch + 1,
    ) == [4, 0]


@pytest.mark.parametrize("usual_zones", [(), ("America/New_York",), ("Asia/Tokyo",)])
def test_local_date_handles_daylight_saving(evaluate, usual_zones):
    cases = [
        (epoch(text), "America/New_York")
        for text in ("2022-11-06T04:30", "2022-11-07T04:30")
    ]
    actual = evaluate(
        lambda ts, tz: dates.local_date(ts.cast("timestamp"), tz, usual_zones),
        "long string",
        *cases,
    )
    assert actual == [date(2022, 11, 6), date(2022, 11, 6)]


def test_wall_clock_time_is_parsed_in_given_time_zone(evaluate):
    cases = ("2022-07-30 12:00:00", "America/Chicago"), (
        "2022-12-30 12:00:00",
        "America/Chicago",
    )
    expected = [epoch("2022-07-30T17:00"), epoch("2022-12-30T18:00")]
    assert evaluate(dates.wall_clock_to_epoch, "string string", *cases) == expected


def test_forecast_weeks_start_on_tuesday(evaluate):
    weeks = evaluate(
        dates.forecast_week,
        "date",
        date(2022, 7, 25),
        date(2022, 7, 26),
        date(2022, 7, 31),
    )
    assert weeks == [date(2022, 7, 19), date(2022, 7, 26), date(2022, 7, 26)]


def test_forecast_daily_rate_rounds_half_away_from_zero(evaluate):
    cases = (7, 0), (35, 0), (-7, 0), (6, 0), (9, None)
    assert evaluate(forecast_daily_rate, "long long", *cases) == [1, 3, -1, 0, None]


def test_category_label_propagates_nulls(evaluate):
    cases = ("1301", "x"), ("13", None)
    actual = evaluate(
        lambda code, label: labels.category_label(code, 2, label),
        "string string",
        *cases,
    )
    assert actual == ["13-x", None]


def test_category_number_accepts_only_ascii_digits(evaluate):
    codes = "0301", "17", " 17", "17\n", "-17", "1234567890", "１７", "", None
    assert evaluate(labels.category_number, "string", *codes) == [301, 17] + [None] * 7


def test_effective_cost_requires_purchase_cost(evaluate):
    assert evaluate(
        prices.effective_cost, "double double", (2, 3), (3, 2), (2, None), (None, 3)
    ) == [3, 3, 2, None]


def test_gross_margin_preserves_floating_point_error(evaluate):
    actual = evaluate(
        prices.gross_margin, "double double", (4.3, 10), (4.5, 10), (1, 0)
    )
    assert actual == [56.99999999999999, 55.00000000000001, None]


def test_shelf_price_and_markdown_margin(evaluate):
    assert evaluate(prices.shelf_price, "double long", (10, 25)) == [7.49]
    assert evaluate(
        prices.markdown_margin, "double double long", (6, 10, 25), (6, 0.01, 0)
    ) == [20, None]


def test_prices_are_rounded_like_numpy(evaluate):
    cases = [
        (cents / 100, discount) for cents in range(99, 600) for discount in (15, 25, 50)
    ]
    expected = [
        np.round(base_price * (100 - discount) / 100, 2)
        for base_price, discount in cases
    ]
    assert evaluate(prices.promo_price, "double long", *cases) == expected


def test_charm_prices(evaluate):
    assert evaluate(prices.charm_price, "double", 4.09, 4.19, 1.0) == pytest.approx(
        [3.99, 4.19, 1.0]
    )


def test_price_equal_to_floor_is_not_flagged_as_priority(evaluate):
    def classify_price(promo_price, floor_price):
        return F.array(*prices.price_floor_priority(promo_price, floor_price).values())

    assert evaluate(classify_price, "double double", (5, 5), (4.99, 5)) == [
        ["algo", "N"],
        ["change", "Y"],
    ]


def test_expiry_alert_amount_and_discount(evaluate):
    def score_batch(quantity, run_rate):
        days_left = F.lit(5)
        doi = risk.days_of_inventory(
            quantity, F.lit(0), run_rate, F.lit(1), EXPIRY.pooled_stock_orgs
        )
        alert = risk.expiry_alert(doi, days_left, run_rate)
        discount = discounts.expiry_discount(
            alert, F.lit(40.0), days_left, F.lit(22), F.lit(2), doi, EXPIRY
        )
        return F.struct(
            alert,
            risk.amount_to_clear(alert, doi, days_left, run_rate, F.lit(-7)),
            discount,
        )

    actual = evaluate(
        score_batch,
        "long double",
        (100, 5),
        (200, 5),
        (26, 5),
        (25, 5),
        (None, 5),
        (9, 0),
        (9, None),
    )
    expected = [
        ("Y", 75, 25),
        ("Y", 175, 30),
        ("Y", 2, 0),
        ("N", 0, 0),
        ("N", 0, 0),
        ("N/A", -7, 15),
        ("N/A", -7, 15),
    ]
    assert list(map(tuple, actual)) == expected


def test_no_demand_discount_tiers(evaluate):
    actual = evaluate(
        lambda margin: discounts.no_demand_discount(margin, EXPIRY),
        "double",
        38,
        37.9,
        32,
        31,
        None,
    )
    assert actual == [15, 10, 10, 5, 5]


def test_initial_markdown_increases_as_remaining_time_decreases(evaluate):
    cases = (40, 1), (40, 0.95), (40, 0.5), (40, 0), (-10, 0.5), (100, 1), (None, 0.5)
    actual = evaluate(
        lambda margin, fraction_left: discounts.initial_markdown(
            margin, fraction_left, CLEARANCE
        ),
        "double double",
        *cases,
    )
    assert actual == [0, 0, 25, 40, -5, None, None]


def test_markdown_steps(evaluate):
    cases = (31, 60), (30, 60), (40, 21), (40, None)
    actual = evaluate(
        lambda days, shelf_life: discounts.markdown_step(days, shelf_life, CLEARANCE),
        "long long",
        *cases,
    )
    assert actual == [1.25, 2.5, 5, 1.25]


def test_sell_through(evaluate):
    cases = (20, 2, 9, 0, 100), (20, 2, 9, 2, 100), (0, None, 9, 0, 100)
    assert evaluate(risk.sell_through, "long long long long long", *cases) == [
        0.9,
        0.88,
        None,
    ]


@pytest.mark.parametrize(
    ("switches", "fastest", "unsold"),
    [
        ({}, 40, 0),
        ({"ease_fast_sellers": True}, 35, 0),
        ({"escalate_unsold": True}, 40, 50),
    ],
)
def test_discount_escalation_tiers(evaluate, switches, fastest, unsold):
    def apply_escalation(sell_through):
        return discounts.escalate_discount(
            F.lit(40.0), sell_through, F.lit(2.5), replace(CLEARANCE, **switches)
        )

    actual = evaluate(apply_escalation, "double", 2, 0.95, 0.85, 0.75, 0.65, 0.64, None)
    assert actual == [fastest, 40, 42.5, 45, 47.5, 50, unsold]


def test_offered_discount_is_capped_and_rounded_half_to_even(evaluate):
    actual = evaluate(
        lambda raw_discount: discounts.offered_discount(raw_discount, CLEARANCE),
        "double",
        21.25,
        22.5,
        27.5,
        2.5,
        90,
        None,
    )
    assert actual == [20, 20, 30, 0, 75, None]


@given(st.floats(0, 200), st.lists(st.floats(-1, 3), min_size=2, max_size=30))
def test_higher_sell_through_never_increases_discount(
    evaluate, previous_discount, sell_through_rates
):
    def compute_offered_discount(sell_through):
        raw_discount = discounts.escalate_discount(
            F.lit(previous_discount), sell_through, F.lit(2.5), CLEARANCE
        )
        return discounts.offered_discount(raw_discount, CLEARANCE)

    actual = evaluate(compute_offered_discount, "double", *sorted(sell_through_rates))
    assert actual == sorted(actual, reverse=True)
    assert set(actual) <= set(range(0, 80, 5))
