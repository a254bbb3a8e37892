"""Convert recommendations into time- and quantity-limited offers for each region."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellby.functions.dates import slot_timestamp
from sellby.functions.discounts import allocate_slot_quantity
from sellby.functions.numeric import bigint_lit
from sellby.functions.prices import charm_price
from sellby.policy import OfferPolicy, Region, SlotRule
from sellby.sources.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of

# Upload schemas. Column names and order must match the shop's import format.
EXPIRY_UPLOAD_SCHEMA = schema_of(
    sales_org_id=BIGINT,
    product_id=BIGINT,
    discount_percentage=BIGINT,
    special_price=DOUBLE,
    max_order_quantity=BIGINT,
    start_time=STRING,
    end_time=STRING,
    is_lighting_deal=STRING,
    price_priority=STRING,
    reason=STRING,
    limit_quantity=BIGINT,
)
CLEARANCE_UPLOAD_SCHEMA = StructType(
    [*EXPIRY_UPLOAD_SCHEMA, *schema_of(storage_type=STRING)]
)
FLASH_DEAL_SCHEMA = schema_of(
    product_id=BIGINT,
    date=DATE,
    quantity=BIGINT,
    quantity_upper_limit=BIGINT,
    view_pos=BIGINT,
)

_SLOT_RULE_SCHEMA = (
    "rule_org bigint, slot string, start string, end string, flash boolean, "
    "share double, extra_units bigint, weekdays array<int>"
)


def _build_rule_table(
    spark: SparkSession, rules: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame of policy rules. Its size is independent of data volume, so it is safe to broadcast."""
    rows = F.from_json(F.lit(json.dumps(rules)), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _get_explicit_orgs(rules: Sequence[SlotRule]) -> list[int]:
    return sorted({org for rule in rules for org in rule.orgs or ()})


def union_slots(spark: SparkSession, rules: Sequence[SlotRule]) -> DataFrame:
    """Combine all slot rules into one DataFrame. A null `rule_org` is the default for orgs not listed in any rule."""
    rows = []
    for rule in rules:
        orgs = rule.orgs
        if orgs is None:
            overridden_orgs = _get_explicit_orgs(
                [other for other in rules if other.slot == rule.slot]
            )
            orgs = [
                None,
                *(
                    org
                    for org in _get_explicit_orgs(rules)
                    if org not in overridden_orgs
                ),
            ]
        rows += [{"rule_org": org, **rule._asdict()} for org in orgs]
    return _build_rule_table(spark, rows, _SLOT_RULE_SCHEMA)


def apply_weekday_blackout(slots: DataFrame) -> DataFrame:
    """Drop the slots whose `offer_date` falls on a weekday that their rule does not cover."""
    return slots.filter(F.array_contains("weekdays", F.weekday("offer_date"))).drop(
        "weekdays"
    )


def expand_slots(
    recommendations: DataFrame, rules: Sequence[SlotRule], days: Sequence[date]
) -> DataFrame:
    """Expand each recommendation to one row per slot its org runs on each of `days`, and add `limit_quantity`."""
    day = F.col("offer_date")
    start = F.col("start")
    end = F.col("end")
    org = F.col("org")
    daily_slots = union_slots(recommendations.sparkSession, rules).withColumn(
        "offer_date", F.explode(F.lit(list(days)))
    )
    schedule = apply_weekday_blackout(daily_slots).withColumns(
        {
            "start_time": slot_timestamp(day, 0, start),
            "end_time": slot_timestamp(day, (end <= start).cast("int"), end),
        }
    )
    join_condition = F.when(org.isin(_get_explicit_orgs(rules)), org).eqNullSafe(
        F.col("rule_org")
    )
    limit = allocate_slot_quantity(
        F.col("qty_to_clear"), F.col("share"), F.col("extra_units")
    )
    return recommendations.join(F.broadcast(schedule), join_condition).withColumn(
        "limit_quantity", limit
    )


def build_clearance_upload(
    slots: DataFrame, policy: OfferPolicy, *extra_columns: str
) -> DataFrame:
    """Format slot offers for upload, appending any `extra_columns`.

    `special_price` is set to the floor price, which the shop uses when `price_priority` is 'Y'.
    """
    return slots.withColumns(
        {
            **_offer_columns(policy),
            "special_price": F.col("floor_price"),
            "is_lighting_deal": F.when(F.col("flash"), "Y").otherwise("N"),
            "reason": F.lit(policy.clearance_reason),
        }
    ).select("slot", *CLEARANCE_UPLOAD_SCHEMA.names, *extra_columns)


def promotion_calendar(
    recommendations: DataFrame, day: date, policy: OfferPolicy, *extra_columns: str
) -> DataFrame:
    """Return all clearance offers for `day`, passing through `extra_columns` from the recommendations."""
    return build_clearance_upload(
        expand_slots(recommendations, policy.slots, [day]), policy, *extra_columns
    )


def build_expiry_offers(
    alerts: DataFrame,
    day: date,
    policy: OfferPolicy,
    window: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the upload columns to expiry alerts. `window` overrides the start and end with wall-clock time strings."""
    if window:
        start, end = map(F.lit, window)
    else:
        start = slot_timestamp(F.lit(day), 0, F.lit(policy.expiry_start))
        end = slot_timestamp(F.lit(day), policy.expiry_days, F.lit(policy.expiry_end))
    return alerts.withColumns(
        {
            **_offer_columns(policy),
            "special_price": charm_price(F.lit(float(policy.expiry_special_price))),
            "start_time": start,
            "end_time": end,
            "is_lighting_deal": F.lit("Y"),
            "price_priority": F.lit("N"),
            "reason": F.lit(policy.expiry_reason),
            "limit_quantity": F.col("amount_to_clear"),
        }
    ).select(*alerts.columns, *EXPIRY_UPLOAD_SCHEMA.names)


def expiry_upload(
    alerts: DataFrame,
    day: date,
    policy: OfferPolicy,
    window: tuple[str, str] | None = None,
) -> DataFrame:
    """Build one flash offer per expiry alert, limited to the amount to clear."""
    return build_expiry_offers(alerts, day, policy, window).select(
        EXPIRY_UPLOAD_SCHEMA.names
    )


def _offer_columns(policy: OfferPolicy) -> dict[str, Column]:
    return {
        "sales_org_id": F.col("org"),
        "product_id": F.col("sku"),
        "discount_percentage": F.col("discount"),
        "max_order_quantity": bigint_lit(policy.max_order_quantity),
    }


def flash_deal_rows(
    recommendations: DataFrame, day: date, policy: OfferPolicy
) -> DataFrame:
    """Build one flash-deal page entry per recommendation. Weekday blackouts do not apply to this page."""
    limit = allocate_slot_quantity(
        F.col("qty_to_clear"), policy.flash_share, policy.flash_extra_units
    )
    return recommendations.select(
        F.col("org").alias("sales_org_id"),
        F.col("sku").alias("product_id"),
        F.lit(day).alias("date"),
        bigint_lit(policy.flash_quantity).alias("quantity"),
        limit.alias("quantity_upper_limit"),
        bigint_lit(policy.flash_view_position).alias("view_pos"),
    )


def fan_out_to_regions(offers: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Replicate offers to each `region` mapped to their org, using the region's org id. Unmapped offers are dropped."""
    region_map = _build_rule_table(
        offers.sparkSession,
        [region._asdict() for region in regions],
        "name string, source_org bigint, target_org bigint",
    ).withColumnRenamed("name", "region")
    return (
        offers.join(
            F.broadcast(region_map), F.col("sales_org_id") == F.col("source_org")
        )
        .withColumn("sales_org_id", F.col("target_org"))
        .select("region", *offers.columns)
    )
