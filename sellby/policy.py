"""Business rule configuration: scopes, thresholds, offer slots and export regions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from types import UnionType
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

MON, TUE, WED, THU, FRI, SAT, SUN = EVERY_DAY = tuple(range(7))


@dataclass(frozen=True)
class Assortment:
    """Commerce system attribute filters for the products a job may price. None means no restriction."""

    segments: tuple[str, ...] = ("chinese", "mainstream", "japanese", "korean")
    departments: tuple[str, ...] | None = None
    skipped_departments: tuple[str, ...] = ()
    storage_type: str | None = None


@dataclass(frozen=True)
class StockScope:
    """Warehouse system attribute filters for the stock a job processes. None means no restriction."""

    location_types: tuple[int, ...] = (3, 4)
    storage_classes: tuple[int, ...] | None = None
    min_category: int | None = None
    max_category: int | None = None
    active_warehouses_only: bool = False


class Restriction(NamedTuple):
    """A category number and price code combination that is excluded from markdowns."""

    category_num: int
    price_code: str


HOUSEHOLD_RESTRICTION = Restriction(17, "Turf")


@dataclass(frozen=True)
class ExpiryPolicy:
    """Expiry control rules for chilled goods."""

    assortment: Assortment = Assortment(departments=("13",), storage_type="R")
    stock: StockScope = StockScope(
        storage_classes=(2,), min_category=1300, max_category=1399
    )
    restrictions: tuple[Restriction, ...] = (HOUSEHOLD_RESTRICTION,)
    # Stock that was replenished within this many days is excluded.
    settling_days: int = 4
    run_rate_days: int = 3
    # Listing snapshots on or before this ISO date are ignored.
    snapshots_after: str | None = "2022-05-15"
    # Orgs whose days of inventory are computed from all sellable stock instead of per batch.
    pooled_stock_orgs: tuple[int, ...] = (4,)
    # (minimum margin, discount) tiers for stock without demand, and the fallback discount below the last tier.
    no_demand_tiers: tuple[tuple[float, int], ...] = ((38, 15), (32, 10))
    no_demand_minimum: int = 5
    discount_multiple: int = 5
    # Sum bookings across order days, so that orders on multiple days do not duplicate a batch.
    collapse_booking_days: bool = False

    def __post_init__(self) -> None:
        if self.discount_multiple <= 0 or self.run_rate_days <= 0:
            raise ValueError("discount_multiple and run_rate_days must be positive")


@dataclass(frozen=True)
class SalesWindow:
    """Sell-through projection settings for a group of categories."""

    # With at least this many days left to ship, the long sales window is used instead of the short one.
    long_from_days: int
    buffer_units: int


@dataclass(frozen=True)
class ClearancePolicy:
    """Clearance rules for marking down batches within their reminder window."""

    assortment: Assortment = Assortment(skipped_departments=("01", "02"))
    stock: StockScope = StockScope(
        storage_classes=(1, 2, 3), min_category=300, active_warehouses_only=True
    )
    restrictions: tuple[Restriction, ...] = (HOUSEHOLD_RESTRICTION,)
    chilled_categories: tuple[int, int] = (1300, 1399)
    chilled_window: SalesWindow = SalesWindow(long_from_days=21, buffer_units=2)
    other_window: SalesWindow = SalesWindow(long_from_days=30, buffer_units=0)
    # Discount points per step: for short shelf-life goods, for batches near their cutoff, and for all others.
    short_life_days: int = 21
    short_life_step: float = 5.0
    near_cutoff_days: int = 30
    near_cutoff_step: float = 2.5
    far_cutoff_step: float = 1.25
    # The discount increases by one step for each threshold that sell-through falls below.
    ladder: tuple[float, ...] = (0.95, 0.85, 0.75, 0.65)
    discount_cap: int = 75
    discount_multiple: int = 5
    # Scale the discount by `easing_factor` once sell-through reaches `fast_sell_through`.
    ease_fast_sellers: bool = False
    fast_sell_through: float = 2.0
    easing_factor: float = 0.9
    # Treat a SKU without recent sales as the slowest seller, instead of ending its markdown.
    escalate_unsold: bool = False

    def __post_init__(self) -> None:
        if self.discount_multiple <= 0 or self.discount_cap % self.discount_multiple:
            raise ValueError(
                "discount_cap must be a multiple of discount_multiple, or snapping could exceed it"
            )
        if not 0 <= self.discount_cap <= 100:
            raise ValueError("discount_cap must be from 0 to 100")


class SlotRule(NamedTuple):
    """The schedule of an offer slot for a group of orgs, and its share of the units to clear.

    `orgs=None` is the default for orgs without their own rule for the slot. A slot whose end is not
    after its start ends the next day.
    """

    slot: str
    orgs: tuple[int, ...] | None
    start: str
    end: str
    flash: bool
    share: float
    extra_units: int
    weekdays: tuple[int, ...] = EVERY_DAY


# The offer schedule, in each org's local time.
SLOT_RULES = (
    SlotRule("main", (1, 2, 4), "12:00:00", "12:59:00", True, 0.3, 1),
    SlotRule("main", (10, 25), "20:00:00", "23:59:00", True, 0.3, 1),
    SlotRule(
        "main", (15,), "19:00:00", "23:59:00", True, 0.3, 1, (MON, WED, THU, SAT, SUN)
    ),
    SlotRule("main", (17,), "19:00:00", "23:59:00", True, 0.3, 1, (MON, WED, SUN)),
    SlotRule("main", (23,), "19:00:00", "23:59:00", True, 0.3, 1, (MON, WED, THU)),
    SlotRule("main", None, "19:00:00", "23:59:00", True, 0.3, 1),
    SlotRule("evening", (1,), "19:00:00", "23:59:00", True, 0.4, 0),
    SlotRule("evening", (2, 4, 25), "20:00:00", "23:59:00", True, 0.4, 0),
    SlotRule("afternoon", (1,), "13:00:00", "18:59:00", False, 0.2, 1),
    SlotRule("afternoon", (2, 4), "13:00:00", "19:59:00", False, 0.2, 1),
    SlotRule("afternoon", (25,), "12:00:00", "19:59:00", False, 0.2, 1),
    SlotRule("afternoon", (10,), "14:30:00", "19:59:00", False, 0.3, 1),
    SlotRule("afternoon", (7, 15, 17, 23), "14:30:00", "18:59:00", False, 0.3, 1),
    SlotRule("overnight", (1, 2, 4, 25), "23:59:59", "10:59:59", False, 0.1, 1),
    SlotRule("overnight", (10, 15), "23:59:59", "10:59:00", False, 0.3, 1),
    SlotRule("overnight", (7, 17, 23), "23:59:59", "13:29:00", False, 0.3, 1),
)


class Region(NamedTuple):
    """An upload target that receives the offers of `source_org` under the ID `target_org`."""

    name: str
    source_org: int
    target_org: int


# The regions that get upload files. MA is served from NY's stock.
REGIONS = (
    Region("BA", 1, 1),
    Region("LA", 2, 2),
    Region("WA", 4, 4),
    Region("NY", 7, 7),
    Region("MA", 7, 12),
    Region("TX", 10, 10),
    Region("IL", 15, 15),
    Region("FL", 23, 23),
)


@dataclass(frozen=True)
class OfferPolicy:
    """Offer schedule, regions and the constant fields of the upload files."""

    slots: tuple[SlotRule, ...] = SLOT_RULES
    regions: tuple[Region, ...] = REGIONS
    max_order_quantity: int = 5
    clearance_reason: str = "Clearance"
    expiry_reason: str = "Expiring Control"
    expiry_special_price: float = 1.0
    # An expiry offer starts on the run date and ends `expiry_days` later.
    expiry_start: str = "00:01:00"
    expiry_end: str = "23:59:00"
    expiry_days: int = 2
    flash_quantity: int = 10
    flash_share: float = 0.3
    flash_extra_units: int = 1
    flash_view_position: int = 99

    def __post_init__(self) -> None:
        # Validate here because these values are used verbatim in the upload files and their directory names.
        slot_bounds = [bound for rule in self.slots for bound in (rule.start, rule.end)]
        for bound in (self.expiry_start, self.expiry_end, *slot_bounds):
            if not re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}", bound):
                raise ValueError(f"{bound!r} is not a time like 09:30:00")
        for rule in self.slots:
            if (
                rule.share < 0
                or rule.extra_units < 0
                or not set(rule.weekdays) <= set(EVERY_DAY)
            ):
                raise ValueError(
                    f"slot {rule.slot} needs weekdays from 0 to 6 and a limit that is not negative"
                )
        for region in self.regions:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", region.name):
                raise ValueError(f"{region.name!r} cannot name a region's folder")


@dataclass(frozen=True)
class Policy:
    """All business rules for a daily run."""

    expiry: ExpiryPolicy = ExpiryPolicy()
    clearance: ClearancePolicy = ClearancePolicy()
    offers: OfferPolicy = OfferPolicy()

    def overridden(self, settings: Mapping[str, Any]) -> Policy:
        """Return a copy with nested overrides applied, e.g. `{"clearance": {"discount_cap": 60}}`."""
        return _apply_overrides(self, settings)


DEFAULT_POLICY = Policy()

_RULE_TABLES = {"restrictions": Restriction, "slots": SlotRule, "regions": Region}


def _apply_overrides(config: Any, settings: Mapping[str, Any]) -> Any:
    field_types = get_type_hints(type(config))
    unknown_keys = set(settings) - set(field_types)
    if unknown_keys:
        raise ValueError(
            f"{type(config).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    changes = {}
    for name, value in settings.items():
        if is_dataclass(getattr(config, name)):
            changes[name] = _apply_overrides(getattr(config, name), value)
        elif name in _RULE_TABLES:
            changes[name] = tuple(_RULE_TABLES[name](*row) for row in _freeze(value))
        else:
            changes[name] = _freeze(value)
            if not _matches_type(changes[name], field_types[name]):
                raise ValueError(f"{name} cannot be {value!r}")
    return replace(config, **changes)


def _freeze(value: Any) -> Any:
    return (
        tuple(_freeze(item) for item in value)
        if isinstance(value, (list, tuple))
        else value
    )


def _matches_type(value: Any, type_hint: Any) -> bool:
    members = get_args(type_hint) if isinstance(type_hint, UnionType) else [type_hint]
    allowed_types = {get_origin(member) or member for member in members}
    return type(value) in allowed_types or (
        type(value) is int and float in allowed_types
    )
