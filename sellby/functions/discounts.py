"""Markdown rules for inventory batches. Discounts are in percent off the base price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellby.functions.numeric import or_zero, round_to_multiple, round_to_bigint
from sellby.functions.prices import promo_price
from sellby.functions.risk import AT_RISK, NO_DEMAND
from sellby.policy import ClearancePolicy, ExpiryPolicy


def window_fraction(
    days_remaining: Column, start_days: Column, end_days: Column
) -> Column:
    """Return the remaining fraction of a selling window from `start_days` to `end_days` before expiry."""
    return F.try_divide(days_remaining, start_days - end_days)


def margin_decay(margin: Column, fraction: Column) -> Column:
    """Return the discount that retains `fraction` of the margin. With no time left, goods sell at cost."""
    retained_margin = margin * fraction
    return F.try_divide(margin - retained_margin, 100 - retained_margin) * 100


def no_demand_discount(margin: Column, policy: ExpiryPolicy) -> Column:
    """Return a flat discount for stock without a run rate. Higher margin tiers get larger discounts."""
    tiers = [
        F.when(margin >= min_margin, discount)
        for min_margin, discount in sorted(policy.no_demand_tiers, reverse=True)
    ]
    return F.coalesce(*tiers, F.lit(policy.no_demand_minimum))


def expiry_discount(
    alert: Column,
    margin: Column,
    days_left: Column,
    shelf_life: Column,
    outbound_days: Column,
    doi: Column,
    policy: ExpiryPolicy,
) -> Column:
    """Return the uncapped expiry discount: margin decay over the shelf life, scaled by the surplus stock fraction."""
    decay = margin_decay(margin, window_fraction(days_left, shelf_life, outbound_days))
    at_risk_discount = round_to_multiple(
        decay * F.try_divide(doi - days_left, doi), policy.discount_multiple
    )
    return (
        F.when(
            (alert == AT_RISK) & (days_left < shelf_life),
            round_to_bigint(at_risk_discount),
        )
        .when(alert == NO_DEMAND, no_demand_discount(margin, policy))
        .otherwise(0)
    )


def initial_markdown(
    margin: Column, fraction: Column, policy: ClearancePolicy
) -> Column:
    """Return the initial discount: margin decay over the reminder window, rounded down to the policy's multiple."""
    multiple = policy.discount_multiple
    return F.floor(margin_decay(margin, fraction) / multiple) * float(multiple)


def markdown_step(
    days_to_ship: Column, shelf_life: Column, policy: ClearancePolicy
) -> Column:
    """Return the percentage points added per missed sell-through threshold. Goods with less time get larger steps."""
    return (
        F.when(shelf_life <= policy.short_life_days, float(policy.short_life_step))
        .when(days_to_ship <= policy.near_cutoff_days, float(policy.near_cutoff_step))
        .otherwise(float(policy.far_cutoff_step))
    )


def escalate_discount(
    previous_discount: Column,
    sell_through: Column,
    step: Column,
    policy: ClearancePolicy,
) -> Column:
    """Increase the previous discount by one step for each missed sell-through threshold.

    A SKU without recent sales has null sell-through and gets 0, unless `policy.escalate_unsold` is set.
    """
    effective_sell_through = (
        or_zero(sell_through) if policy.escalate_unsold else sell_through
    )
    thresholds_missed = sum(
        (effective_sell_through < threshold).cast("int") for threshold in policy.ladder
    )
    escalated_discount = or_zero(previous_discount + thresholds_missed * step)
    if not policy.ease_fast_sellers:
        return escalated_discount
    reduced_discount = round_to_multiple(
        previous_discount * policy.easing_factor, policy.discount_multiple
    )
    return F.when(
        effective_sell_through >= policy.fast_sell_through, reduced_discount
    ).otherwise(escalated_discount)


def offered_discount(raw_discount: Column, policy: ClearancePolicy) -> Column:
    """Return the customer-facing discount: capped, then rounded to the policy's multiple."""
    capped_discount = F.when(
        raw_discount > policy.discount_cap, policy.discount_cap
    ).otherwise(raw_discount)
    return round_to_multiple(capped_discount, policy.discount_multiple).cast("bigint")


def max_allowed_discount(
    base_price: Column, min_price: Column, policy: ClearancePolicy
) -> Column:
    """Return the largest valid discount that keeps the price at or above `min_price`, or 0 if there is none."""
    candidate_discounts = F.lit(
        list(range(0, policy.discount_cap + 1, policy.discount_multiple))
    )
    allowed_discounts = F.filter(
        candidate_discounts,
        lambda discount: promo_price(base_price, discount) >= min_price,
    )
    return or_zero(F.array_max(allowed_discounts)).cast("bigint")


def allocate_slot_quantity(
    qty_to_clear: Column, share: Column | float, extra_units: Column | int
) -> Column:
    """Return the quantity limit for one offer. A day's limits do not necessarily sum to the stock quantity."""
    return round_to_bigint(qty_to_clear * share) + extra_units
