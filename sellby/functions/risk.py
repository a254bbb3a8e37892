"""Expiry risk metrics that estimate whether a batch will sell before its shipping cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AT_RISK = "Y"
SAFE = "N"
NO_DEMAND = "N/A"


def days_of_inventory(
    quantity: Column,
    available_qty: Column,
    daily_rate: Column,
    org: Column,
    pooled_orgs: Sequence[int],
) -> Column:
    """Return the batch's days of inventory at `daily_rate`. For `pooled_orgs`, use total sellable stock instead."""
    return F.try_divide(
        F.when(org.isin(*pooled_orgs), available_qty).otherwise(quantity), daily_rate
    )


def expiry_alert(doi: Column, days_left: Column, daily_rate: Column) -> Column:
    """Return 'Y' if days of inventory exceed `days_left`, 'N' if not, and 'N/A' if the rate is null or zero."""
    return (
        F.when(daily_rate.isNull() | (daily_rate == 0), NO_DEMAND)
        .when(doi > days_left, AT_RISK)
        .otherwise(SAFE)
    )


def amount_to_clear(
    alert: Column, doi: Column, days_left: Column, daily_rate: Column, net_stock: Column
) -> Column:
    """Return the projected unsold units at the cutoff, or all unbooked stock if there is no demand."""
    surplus = F.ceil((doi - days_left) * daily_rate)
    return (
        F.when(alert == AT_RISK, surplus)
        .when(alert == NO_DEMAND, net_stock)
        .otherwise(0)
    )


def sell_through(
    units: Column,
    purchase_days: Column,
    days_to_ship: Column,
    buffer_units: Column,
    qty_to_clear: Column,
) -> Column:
    """Return the fraction of `qty_to_clear` projected to sell before the cutoff at the recent sales rate."""
    return F.try_divide(
        F.try_divide(units, purchase_days) * days_to_ship - buffer_units, qty_to_clear
    )


def cover_days(qty_to_clear: Column, daily_rate: Column) -> Column:
    """Return the days needed to sell `qty_to_clear` at the planned daily rate, rounded to the nearest day."""
    return F.rint(F.try_divide(qty_to_clear, daily_rate)).cast("bigint")
