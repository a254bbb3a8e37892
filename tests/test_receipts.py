"""Tests for the FEFO receipt replay, using hand-computed examples and a brute-force reference."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest

from sellby import reports
from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, SNAPSHOT_CLOCK
from sellby.operators.depletion import allocate_orders_fefo
from tests.shop import NOW, make_shop_tables
from tests.support import make_df, values

RECEIPT_SCHEMA = "rec_id long, sku long, org long, quantity long, received_epoch long, cutoff_epoch long"
ORDER_SCHEMA = "sku long, org long, quantity long, ordered_at timestamp"


def make_timestamp(days=0, **delta_kwargs):
    return (SNAPSHOT_CLOCK.instant + timedelta(days, **delta_kwargs)).replace(
        tzinfo=None
    )


def make_receipt(rec_id, quantity, received_day, cutoff_day=None, **overrides):
    expiry = 0 if cutoff_day is None else NOW + (cutoff_day + 2) * SECONDS_PER_DAY
    return (
        dict(
            rec_id=rec_id,
            quantity=quantity,
            received_epoch=NOW + received_day * SECONDS_PER_DAY,
            expire_epoch=expiry,
        )
        | overrides
    )


def make_order_line(line_id, quantity, ordered_at, **overrides):
    return dict(line_id=line_id, quantity=quantity, ordered_at=ordered_at) | overrides


def run_receipt_replay(spark, receipts, lines):
    result = reports.receipt_waste_replay(
        spark, make_shop_tables(spark, inbound_item=receipts, order_line=lines)
    )
    return values(
        result, "rec_id", "sold_units", "waste_units", "left_units", "last_sold_at"
    )


def test_short_dated_receipt_is_allocated_before_older_stock_until_cutoff(spark):
    receipts = [
        make_receipt(1, 10, -9),
        make_receipt(2, 10, -9, 0),
        make_receipt(3, 10, -6, -4),
        make_receipt(4, 7, -3, -5),
    ]
    lines = [
        make_order_line(1, 50, make_timestamp(-9, microseconds=-1)),
        make_order_line(2, 2, make_timestamp(-9)),
        make_order_line(3, 3, make_timestamp(-4, microseconds=-1)),
        make_order_line(4, 4, make_timestamp(-4)),
        make_order_line(5, 1, make_timestamp()),
        make_order_line(6, 50, make_timestamp(microseconds=1)),
    ]
    assert run_receipt_replay(spark, receipts, lines) == [
        (1, 1, 0, 9, make_timestamp()),
        (2, 6, 4, 0, make_timestamp(-4)),
        (3, 3, 7, 0, make_timestamp(-4, microseconds=-1)),
        (4, 0, 7, 0, None),
    ]


def test_replay_uses_only_valid_receipts_and_latest_order_line_versions(spark):
    invalid_receipts = [
        make_receipt(2, 0, -9),
        make_receipt(3, 5, 1),
        make_receipt(4, 5, -9, warehouse_id=None),
        make_receipt(5, None, -9),
    ]
    lines = [
        make_order_line(line_id, 2, make_timestamp(-5)) for line_id in (1, 1, 2, 3, 4)
    ] + [
        make_order_line(2, 3, make_timestamp(-5), loaded_at=make_timestamp()),
        make_order_line(
            3, 2, make_timestamp(-5), loaded_at=make_timestamp(), payment_mode="C"
        ),
        make_order_line(4, 2, make_timestamp(1), loaded_at=make_timestamp()),
    ]
    receipts = [
        make_receipt(1, 100, -9),
        *invalid_receipts,
        make_receipt(6, 8, -9, -5, sku=99),
    ]
    assert run_receipt_replay(spark, receipts, lines) == [
        (1, 5, 0, 95, make_timestamp(-5)),
        (6, 0, 0, 8, None),
    ]


def brute_force_allocation(receipts, orders):
    sold_units = dict.fromkeys((row[0] for row in receipts), 0)
    last_sold_at = {}
    fefo_receipts = sorted(
        (math.inf if row[5] is None else row[5], *row[:5]) for row in receipts
    )
    for *order_key, remaining, ordered_at in sorted(orders, key=lambda order: order[3]):
        for cutoff, rec_id, *receipt_key, quantity, received in fefo_receipts:
            allocated = min(remaining, quantity - sold_units[rec_id])
            if (
                allocated
                and receipt_key == order_key
                and received <= ordered_at.timestamp() < cutoff
            ):
                sold_units[rec_id], last_sold_at[rec_id], remaining = (
                    sold_units[rec_id] + allocated,
                    ordered_at,
                    remaining - allocated,
                )
    return [
        (rec_id, units, last_sold_at.get(rec_id))
        for rec_id, units in sold_units.items()
    ]


@pytest.mark.parametrize("largest", [9, 10**12])
def test_fefo_allocation_matches_brute_force(spread_spark, largest):
    rng = random.Random(largest)

    def random_sku_org_quantity():
        return (
            rng.choice([0, rng.randrange(30)]),
            rng.randrange(2),
            rng.randint(1, rng.choice([3, largest])),
        )

    def random_epoch():
        return NOW - rng.randint(-2, 40) * SECONDS_PER_HOUR

    def random_timestamp():
        return make_timestamp(
            hours=-rng.randint(0, 42), microseconds=rng.choice([-1, 0, 1, 10**9])
        )

    receipts = [
        (
            rec_id,
            *random_sku_org_quantity(),
            random_epoch(),
            random_epoch() if rec_id % 9 else None,
        )
        for rec_id in range(900)
    ]
    orders = [(*random_sku_org_quantity(), random_timestamp()) for _ in range(600)]
    allocations = allocate_orders_fefo(
        make_df(spread_spark, RECEIPT_SCHEMA, receipts),
        make_df(spread_spark, ORDER_SCHEMA, orders),
    )
    assert values(
        allocations, "rec_id", "sold_units", "last_sold_at"
    ) == brute_force_allocation(receipts, orders)
