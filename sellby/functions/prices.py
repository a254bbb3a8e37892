"""Costs, margins and customer prices.

Discounts are later rounded to fixed increments, where floating-point error can change the result. The order of
operations is therefore part of each rule, and margins such as 56.99999999999999 are intentionally left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellby.functions.numeric import round_cents


def base_price(list_price: Column, current_price: Column) -> Column:
    """Return the price that discounts apply to."""
    return F.coalesce(list_price, current_price)


def effective_cost(cost: Column, avg_cost: Column) -> Column:
    """Return the higher of purchase cost and average cost, or null if the purchase cost is null."""
    return F.when(avg_cost > cost, avg_cost).otherwise(cost)


def gross_margin(cost: Column, price: Column) -> Column:
    """Return the margin as a whole percentage of the price."""
    return round_cents(1 - F.try_divide(cost, price)) * 100


def promo_price(base: Column, discount: Column) -> Column:
    """Return the base price reduced by `discount` percent."""
    return round_cents(base * (100 - discount) / 100)


def shelf_price(base: Column, discount: Column) -> Column:
    """Return the customer-facing price, one cent below the promotion price."""
    return promo_price(base, discount) - 0.01


def markdown_margin(cost: Column, base: Column, discount: Column) -> Column:
    """Return the gross margin at the shelf price."""
    return gross_margin(cost, shelf_price(base, discount))


def charm_price(price: Column) -> Column:
    """Lower a price ending in .09 to end in .99, so that 4.09 becomes 3.99."""
    return F.when(round_cents(price - F.floor(price)) == 0.09, price - 0.1).otherwise(
        price
    )


def price_floor_priority(offer_price: Column, floor_price: Column) -> dict[str, Column]:
    """Return an offer's price class and upload priority. The shop must use the floor price for offers below it."""
    meets_floor = offer_price >= floor_price
    return {
        "price_class": F.when(meets_floor, "algo").otherwise("change"),
        "price_priority": F.when(meets_floor, "N").otherwise("Y"),
    }
