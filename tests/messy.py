"""Generate small source tables of dirty data that still satisfy their key constraints. All names and codes are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from typing import Any

from sellby.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SNAPSHOT_CLOCK,
    midnight_epoch,
)

NOW = SNAPSHOT_CLOCK.epoch
SKUS = range(1, 25)
ORGS = (1, 4, 7, 12, 17, 31)
WAREHOUSES = range(1, 12)
TIME_ZONES = (
    "America/Los_Angeles",
    "America/New_York",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
)
LOCATIONS = ("A1", "a1", "A1 ", "B2", "")
EDGE_CASE_STRINGS = (
    "N/A",
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\slash\\",
    "冷 🧊",
    "#1",
    "null",
    '""',
)


class _MessyRandom(random.Random):
    def pick(self, *options: Any) -> Any:
        return self.choice(options)

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        """Return `default` with 90% probability, otherwise None or one of `edge_cases`."""
        return default if self.random() < 0.9 else self.choice((None, *edge_cases))

    def price(self, min_cents: int, max_cents: int) -> float | None:
        return self.mostly(self.randint(min_cents, max_cents) / 100, 0.0, -1.0)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_product(rng: _MessyRandom, sku: int) -> dict:
    catalogue_num = ("1301", "1302", "1301", "0301", "17")[sku % 5]
    label_columns = (
        "name",
        "name_en",
        "department_label",
        "category_label",
        "sub_category_label",
        "buyer_name",
        "tier",
    )
    return {
        "sku": sku,
        **{
            column: rng.mostly(rng.choice(EDGE_CASE_STRINGS))
            for column in label_columns
        },
        "catalogue_num": rng.mostly(catalogue_num, "13", "1301\n", "13x1", "0101", "1"),
        "sub_catalogue_num": rng.mostly(f"{catalogue_num}01"),
        "segment": rng.mostly("korean", "Korean"),
        "buyer_id": rng.mostly(sku % 2),
        "storage_type": rng.mostly("R", "N", ""),
        "storage_class": rng.mostly(2, 1, 4),
        "category_id": rng.mostly(1301, 299, 300, 1400),
        "check_shelf_life": rng.mostly(1, 0, 1),
        "shelf_life": rng.mostly(rng.pick(14, 21, 60), 2),
        "outbound_days": rng.mostly(2, 0, -1),
        "receiving_days": rng.mostly(10),
        "reminder_days": rng.mostly(rng.pick(12, 45), 2, 1),
        "exempt_from": rng.mostly(None, "expiry", "clearance", "Clearance"),
        "floor_price": rng.pick(None, None, 6.0),
    }


def _generate_warehouse(rng: _MessyRandom, warehouse_id: int) -> dict:
    org = ORGS[warehouse_id % len(ORGS)]
    return {
        "warehouse_id": warehouse_id,
        "org": org if warehouse_id != 10 else None,
        "title": rng.mostly(rng.choice(EDGE_CASE_STRINGS)),
        "status": rng.mostly("A", "X"),
        "is_active": rng.mostly(1, 0),
        "time_zone": rng.choice(TIME_ZONES),
        "map_org": rng.mostly(org, 1),
        "inventory_id": rng.mostly(warehouse_id, 1),
    }


def _generate_promotion(
    rng: _MessyRandom, promotion_id: int, price_ids: list[int]
) -> dict:
    start = (
        midnight_epoch(SNAPSHOT_CLOCK.day())
        + rng.randint(rng.pick(-4, -40) * 4, 4) * 6 * SECONDS_PER_HOUR
        - rng.pick(0, 1800)
    )
    return {
        "promotion_id": promotion_id,
        "price_id": rng.pick(
            price_ids[0], rng.choice(price_ids), rng.choice(price_ids)
        ),
        "discount_pct": rng.mostly(
            rng.pick(5.0, 20.0, 22.5, 70.0), 0.0, -5.0, 1.0, 120.0
        ),
        "start_epoch": start,
        "end_epoch": rng.mostly(
            start + rng.pick(1, 600, 6 * SECONDS_PER_HOUR, 3 * SECONDS_PER_DAY),
            start,
            start - 1,
            253_402_300_799,
        ),
        "is_flash": rng.mostly("Y", "N", "y"),
        "limit_quantity": rng.mostly(rng.randint(1, 9), 0),
        "max_order_quantity": rng.mostly(3, -1),
        "reason": rng.mostly("Clearance", " CLEARANCE ", "clearance\t", "Weekly"),
    }


def _generate_order_line(rng: _MessyRandom, line_id: int, version: int) -> dict:
    age_days = rng.randint(-2, rng.pick(5, 37))
    ordered_at = SNAPSHOT_CLOCK.instant - timedelta(
        age_days, hours=rng.randint(0, 23), microseconds=rng.pick(0, 0, 1)
    )
    load_delay = timedelta(hours=rng.pick(0, 2, 24, 90), microseconds=version * 10)
    sku, org = rng.pick(
        (1, 1), *((rng.choice([*SKUS, 99]), rng.choice([*ORGS, 99])) for _ in range(4))
    )
    return {
        "line_id": line_id,
        "order_id": rng.pick(0, line_id // 4, line_id // 4),
        "sku": sku,
        "org": org,
        "order_day": SNAPSHOT_CLOCK.day(-age_days),
        "delivery_day": rng.mostly(SNAPSHOT_CLOCK.day(rng.randint(-1, 1) - age_days)),
        "quantity": rng.mostly(rng.randint(1, 5), 0, -3),
        "unit_price": rng.price(200, 900),
        "payment_mode": rng.mostly("F", "f", "F ", "C"),
        "storage_type": rng.mostly("R", "N"),
        "department": rng.mostly("13", "03", ""),
        "ordered_at": ordered_at,
        "loaded_at": ordered_at + load_delay,
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, with nulls, duplicates, orphan keys, boundary values and a few hot keys."""
    rng = _MessyRandom(seed)
    items = [
        {"sku": sku, "warehouse_id": warehouse}
        for sku in (*SKUS, 99)
        for warehouse in (*WAREHOUSES, 99)
    ]
    listings = [{"sku": sku, "org": org} for sku in (*SKUS, 99) for org in (*ORGS, 99)]

    def generate_expiry() -> int | None:
        return rng.mostly(
            NOW
            + rng.randint(-1, rng.pick(14, 50)) * SECONDS_PER_DAY
            + rng.pick(0, 1, -1, 9 * SECONDS_PER_HOUR),
            0,
        )

    return {
        "product": [_generate_product(rng, sku) for sku in SKUS],
        "warehouse_dim": [
            _generate_warehouse(rng, warehouse_id) for warehouse_id in WAREHOUSES
        ],
        "product_price": [
            {
                **listing,
                "price_id": price_id,
                "price": rng.price(700, 1200),
                "base_price": rng.pick(None, rng.price(700, 1200)),
                "cost": rng.price(300, 800),
                "price_code": rng.pick(None, "Turf", "turf"),
                "has_cost_record": rng.random() < 0.9,
                "avg_cost": rng.price(300, 800),
            }
            for price_id, listing in enumerate(listings)
            if price_id % 11 != 5
        ],
        "promotion": [
            _generate_promotion(rng, promotion_id, list(range(len(listings))))
            for promotion_id in range(500)
        ],
        "inventory": [
            {**item, "available_qty": rng.mostly(rng.randint(1, 90), 0, -4)}
            for item in rng.sample(items, 270)
        ],
        "forecast": rng.with_repeats(
            [
                {
                    **item,
                    "week_start": SNAPSHOT_CLOCK.day(rng.pick(-4, -4, -4, -7, -11)),
                    "selling_local": rng.mostly("Y", "y"),
                    "sold_this_week": rng.mostly(rng.pick(0, 7, 21, 40), -21),
                    "sold_last_week": rng.mostly(rng.pick(0, 14)),
                }
                for item in rng.choices(items, k=700)
            ]
        ),
        "cost_history": rng.with_repeats(
            [
                {
                    **item,
                    "day": SNAPSHOT_CLOCK.day(-rng.pick(1, 1, 2, 3, 4, 9, 30)),
                    "avg_cost": rng.price(500, 501),
                }
                for item in rng.choices(items, k=1500)
            ]
        ),
        "listing_history": rng.with_repeats(
            [
                {
                    **listing,
                    "day": SNAPSHOT_CLOCK.day(-age_days),
                    "created_at": SNAPSHOT_CLOCK.instant
                    - timedelta(age_days, hours=rng.pick(8, 11)),
                    "available": rng.mostly(rng.pick(0, 1, 1), -1, 2),
                }
                for listing in listings
                for age_days in rng.choices([*range(12), 35, 36, 76, 77], k=20)
            ]
        ),
        "stock_batch": [
            {
                **item,
                "batch_id": batch_id,
                "location_no": rng.mostly(rng.choice(LOCATIONS)),
                "location_type": rng.mostly(rng.pick(3, 4), 1),
                "expire_epoch": generate_expiry(),
            }
            for batch_id, item in enumerate(
                rng.choices(items, k=1200) + [items[5]] * 300
            )
        ],
        "stock_balance": rng.with_repeats(
            [
                {
                    **item,
                    "location_no": rng.mostly(rng.choice(LOCATIONS)),
                    "quantity": rng.mostly(rng.randint(1, 30), 0, -5),
                    "allocated_qty": rng.mostly(rng.randint(0, 2)),
                }
                for item in rng.choices(items, k=1500)
            ]
        ),
        "inbound_item": [
            {
                "rec_id": rec_id,
                "inbound_id": rec_id // 5,
                "warehouse_id": rng.mostly(item["warehouse_id"]),
                "sku": item["sku"],
                "quantity": rng.mostly(10),
                "received_epoch": rng.mostly(
                    midnight_epoch(SNAPSHOT_CLOCK.day(-rng.randint(3, 12)))
                    - rng.pick(0, 1)
                ),
                "expire_epoch": generate_expiry(),
            }
            for rec_id, item in enumerate(rng.choices(items, k=800))
        ],
        "order_line": rng.with_repeats(
            [
                _generate_order_line(rng, line_id, version)
                for line_id in range(3000)
                for version in range(rng.pick(1, 1, 1, 3))
            ]
        ),
    }
