"""Synthetic shop data with one chilled SKU in one warehouse. Tests override one value at a time.

By default, the batch of 100 units has 10 days left of a 20-day window and a 40% margin, and sells 5 units per day.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from sellby import Tables
from sellby.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, SNAPSHOT_CLOCK
from tests.support import make_source_df

NOW = SNAPSHOT_CLOCK.epoch
EXPIRY = NOW + 12 * SECONDS_PER_DAY + SECONDS_PER_HOUR
_ITEM_KEY = {"sku": 1, "warehouse_id": 101}
_LISTING_KEY = {"sku": 1, "org": 1}

_DEFAULT_ROWS = {
    "product": {
        "sku": 1,
        "name": "豆腐",
        "name_en": "Tofu",
        "catalogue_num": "1301",
        "segment": "korean",
        "storage_type": "R",
        "storage_class": 2,
        "category_id": 1301,
        "check_shelf_life": 1,
        "shelf_life": 22,
        "outbound_days": 2,
        "receiving_days": 15,
        "reminder_days": 22,
    },
    "warehouse_dim": {
        "warehouse_id": 101,
        "org": 1,
        "title": "North",
        "status": "A",
        "is_active": 1,
        "time_zone": "America/Los_Angeles",
        "map_org": 1,
        "inventory_id": 101,
    },
    "product_price": {
        **_LISTING_KEY,
        "price_id": 1,
        "price": 10.0,
        "cost": 6.0,
        "has_cost_record": True,
    },
    "promotion": {
        "promotion_id": 1,
        "price_id": 1,
        "discount_pct": 20.0,
        "start_epoch": NOW - SECONDS_PER_DAY,
    },
    "inventory": {**_ITEM_KEY, "available_qty": 300},
    "forecast": {
        **_ITEM_KEY,
        "week_start": SNAPSHOT_CLOCK.day(-4),
        "selling_local": "Y",
        "sold_this_week": 35,
        "sold_last_week": 0,
    },
    "cost_history": {**_ITEM_KEY, "day": SNAPSHOT_CLOCK.day(-1), "avg_cost": 5.0},
    "listing_history": {
        **_LISTING_KEY,
        "day": SNAPSHOT_CLOCK.day(-2),
        "created_at": SNAPSHOT_CLOCK.shifted(-3).instant,
        "available": 1,
    },
    "stock_batch": {
        **_ITEM_KEY,
        "batch_id": 1,
        "location_no": "A",
        "location_type": 3,
        "expire_epoch": EXPIRY,
    },
    "stock_balance": {
        **_ITEM_KEY,
        "location_no": "A",
        "quantity": 100,
        "allocated_qty": 0,
    },
    "inbound_item": {
        **_ITEM_KEY,
        "rec_id": 1,
        "inbound_id": 1,
        "quantity": 100,
        "received_epoch": NOW - 9 * SECONDS_PER_DAY,
    },
    "order_line": {
        **_LISTING_KEY,
        "line_id": 1,
        "order_id": 1,
        "order_day": SNAPSHOT_CLOCK.day(-2),
        "delivery_day": SNAPSHOT_CLOCK.day(-2),
        "quantity": 5,
        "payment_mode": "F",
        "storage_type": "R",
        "department": "13",
        "ordered_at": SNAPSHOT_CLOCK.shifted(-2).instant,
        "loaded_at": SNAPSHOT_CLOCK.shifted(-2).instant,
    },
}


def make_default_row(name: str, /, **overrides: Any) -> dict:
    """Return the default row for table `name` with the given column overrides."""
    return _DEFAULT_ROWS[name] | overrides


def make_shop_rows(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build rows for every table: its default row, or one row per override dict. `promotion` is empty by default."""
    overrides = {"promotion": []} | overrides
    return {
        name: [
            make_default_row(name, **row_overrides)
            for row_overrides in overrides.get(name, [{}])
        ]
        for name in _DEFAULT_ROWS
    }


def make_shop_tables(spark: SparkSession, **overrides: list[dict]) -> Tables:
    rows = make_shop_rows(**overrides)
    return Tables(spark, lambda name: make_source_df(spark, name, rows[name]))
