"""Tests for the charged price audit, using worked examples and a brute-force reference."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from sellby import reports
from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, SNAPSHOT_CLOCK
from sellby.operators.intervals import flatten_periods_by_max
from tests.shop import NOW, make_shop_tables
from tests.support import make_df, values


def make_offer(promotion_id, discount, start, end):
    return {
        "promotion_id": promotion_id,
        "discount_pct": discount,
        "start_epoch": start,
        "end_epoch": end,
    }


def make_order_line(line_id, price, offset_hours, **overrides):
    return {
        "line_id": line_id,
        "unit_price": price,
        "ordered_at": SNAPSHOT_CLOCK.instant + timedelta(hours=offset_hours),
    } | overrides


def compute_steps(spark, periods, days):
    periods_df = make_df(spark, "key long, start long, end long, value double", periods)
    days_df = make_df(spark, "day long", [(day,) for day in days])
    steps_df = flatten_periods_by_max(
        periods_df, ["key"], F.col("start"), F.col("end"), "value", days_df
    )
    return values(steps_df, "key", "since", "until", "value")


def test_audit_compares_lines_to_max_discount_and_rerun_overwrites_findings(
    spark, tmp_path
):
    def run_audit(*lines):
        tables = make_shop_tables(
            spark,
            product=[{"floor_price": 6.0}],
            promotion=offers,
            order_line=list(lines),
        )
        summary_df = reports.charged_price_audit(spark, tables, str(tmp_path))
        findings_df = spark.read.parquet(str(tmp_path / "price_findings"))
        return (
            values(
                summary_df,
                "outcome",
                "lines",
                "units",
                "gap_cents",
                "below_floor_units",
            ),
            values(
                findings_df,
                "line_id",
                "outcome",
                "paid_cents",
                "due_cents",
                "below_floor",
            ),
        )

    offers = [
        make_offer(1, 20.0, NOW, NOW + 4 * SECONDS_PER_HOUR),
        make_offer(2, 50.0, NOW + SECONDS_PER_HOUR, NOW + 2 * SECONDS_PER_HOUR),
        make_offer(3, 90.0, 0, None),
    ]
    summary, findings = run_audit(
        make_order_line(1, 7.99, 0),
        make_order_line(1, 7.99, 0),
        make_order_line(2, 5.0, 1),
        make_order_line(3, 8.02, 2),
        make_order_line(4, 8.0, 4),
        make_order_line(5, 10.01, 4),
        make_order_line(6, None, 1),
        make_order_line(7, 1.0, 1, sku=99),
        make_order_line(8, 1.0, 1),
        make_order_line(8, 1.0, 1, loaded_at=SNAPSHOT_CLOCK.instant, payment_mode="C"),
    )
    assert summary == [
        ("on_offer", 2, 10, -5, 5),
        ("overcharged", 1, 5, 10, 0),
        ("regular", 1, 5, 5, 0),
        ("undercharged", 1, 5, -1000, 0),
        ("unpriced", 2, 10, None, 0),
    ]
    assert findings == [
        (2, "on_offer", 500, 500, True),
        (3, "overcharged", 802, 800, False),
        (4, "undercharged", 800, 1000, False),
    ]
    assert run_audit(make_order_line(1, 10.0, -1)) == ([("regular", 1, 5, 0, 0)], [])


def test_flattened_steps_are_disjoint_and_hold_max_active_value(spread_spark):
    rng, periods = random.Random(3), []
    for _ in range(300):
        key, start = (
            rng.choice([0, rng.randrange(20)]),
            rng.randrange(-48, 72) * SECONDS_PER_HOUR,
        )
        duration = rng.choice(
            [
                -SECONDS_PER_HOUR,
                0,
                1,
                SECONDS_PER_HOUR,
                5 * SECONDS_PER_HOUR,
                SECONDS_PER_DAY,
                2**62 if key else 1,
            ]
        )
        periods.append(
            (
                key,
                start,
                start + duration,
                rng.choice([None, -5.0, 0.0, 10.0, rng.random() * 50]),
            )
        )
    steps = compute_steps(spread_spark, periods, range(-3, 4))
    for key in range(20):
        for ts in (
            hour * SECONDS_PER_HOUR + offset
            for hour in range(-50, 90)
            for offset in (-1, 0, 1)
        ):
            active_values = [
                row[3]
                for row in periods
                if row[0] == key and row[1] <= ts < row[2] and row[3] is not None
            ]
            assert [
                row[3] for row in steps if row[0] == key and row[1] <= ts < row[2]
            ] == sorted(active_values)[-1:]


def test_overlapping_open_ended_offers_flatten_to_one_step_per_order_day(spark):
    periods = [
        (1, start, 2**63 - 1, float(start % 5)) for start in range(-5_000, 5_000)
    ]
    assert compute_steps(spark, periods, [0, 10**6]) == [
        (1, 0, SECONDS_PER_DAY, 4),
        (1, 10**6 * SECONDS_PER_DAY, (10**6 + 1) * SECONDS_PER_DAY, 4),
    ]
