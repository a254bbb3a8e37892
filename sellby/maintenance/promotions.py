"""Upsert the day's offers into the promotion table, from which the next run reads its previous discounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.dates import epoch_week, wall_clock_to_epoch
from sellby.keys import LISTING_KEY
from sellby.operators import offers
from sellby.operators.catalog import get_org_time_zones
from sellby.operators.rows import all_of, get_latest_rows
from sellby.plans.clearance import AggregatedClearancePlan
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SOURCE_SCHEMAS,
    STRING,
    schema_of,
)
from sellby.sources.sinks import write_table
from sellby.sources.store import StoredTable
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import run_in_parallel, materialize, new_scratch_dir

ACTION_KEPT = "kept"
OFFER_KEY = ["price_id", "start_epoch"]
PROMOTION_SCHEMA = schema_of(
    price_id=BIGINT,
    start_epoch=BIGINT,
    end_epoch=BIGINT,
    discount_pct=DOUBLE,
    is_flash=STRING,
    limit_quantity=BIGINT,
    action=STRING,
    start_week=DATE,
)


def promotion_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/promotions", PROMOTION_SCHEMA, "start_week")


def read_stored_promotions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the merged table in `out_dir` as the `promotion` input of a later run. Columns not stored are null."""
    table = promotion_table(spark, out_dir)
    if not table.exists:
        raise FileNotFoundError(f"no offers have been merged into {table.path}")
    return table.read().to(SOURCE_SCHEMAS["promotion"])


def resolve_offers(
    exported_offers: DataFrame, product_price: DataFrame, warehouse_dim: DataFrame
) -> DataFrame:
    """Add the promotion table's columns to exported offers, with a `rejection` reason if a lookup fails."""
    time_zone = F.col("time_zone")
    return (
        exported_offers.withColumnsRenamed({"product_id": "sku", "sales_org_id": "org"})
        .join(product_price.select("price_id", *LISTING_KEY), LISTING_KEY, "left")
        .join(get_org_time_zones(warehouse_dim), "org", "left")
        .withColumns(
            {
                "start_epoch": wall_clock_to_epoch(F.col("start_time"), time_zone),
                "end_epoch": wall_clock_to_epoch(F.col("end_time"), time_zone),
                "discount_pct": F.col("discount_percentage").cast("double"),
                "is_flash": F.col("is_lighting_deal"),
                "rejection": F.when(F.col("price_id").isNull(), "no_price").when(
                    time_zone.isNull(), "no_time_zone"
                ),
            }
        )
    )


def _to_promotion_schema(df: DataFrame, action: str) -> DataFrame:
    week = epoch_week(F.col("start_epoch"))
    return df.withColumns({"action": F.lit(action), "start_week": week}).select(
        PROMOTION_SCHEMA.names
    )


def _upsert_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the stored rows by key, using a single shuffle."""
    join_keys = [*OFFER_KEY, "start_week"]
    values = F.struct(
        *(name for name in PROMOTION_SCHEMA.names if name not in join_keys)
    )
    old, new = F.col("old"), F.col("new")
    updated_row = F.when(
        old.isNotNull() & new.isNotNull(), new.withField("action", F.lit("updated"))
    )
    joined = stored.select(*join_keys, values.alias("old")).join(
        updates.select(*join_keys, values.alias("new")), join_keys, "full"
    )
    return joined.select(
        *join_keys, F.coalesce(updated_row, new, old).alias("row")
    ).select(*join_keys, "row.*")


def _find_source_changes(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or changed source rows. Keys with a merged offer are excluded, as the offer takes precedence."""
    same_key = [F.col(f"source.{key}") == F.col(f"stored.{key}") for key in OFFER_KEY]
    same_row = all_of(
        F.col(f"source.{name}").eqNullSafe(F.col(f"stored.{name}"))
        for name in source.columns
    )
    keep_stored = (F.col("stored.action") != ACTION_KEPT) | same_row
    return source.alias("source").join(
        stored.alias("stored"), [*same_key, keep_stored], "left_anti"
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the source rows in `changes` first, then the offers."""
    is_from_source = F.col("action") == ACTION_KEPT
    source_changes = changes.filter(is_from_source)
    return _upsert_rows(
        stored.join(source_changes, OFFER_KEY, "left_anti").unionByName(source_changes),
        changes.filter(~is_from_source),
    )


def merge_offers(
    exported_offers: DataFrame, tables: Tables, out_dir: str
) -> StoredTable:
    """Merge exported offers into the stored promotions, after applying changes from the source table.

    Offers are deduplicated by price id and start time, keeping the highest discount, then the highest quantity limit.
    `action` records the last merge operation on a row. Unresolved offers go to `rejected_offers` with the reason.
    """
    table = promotion_table(tables.spark, out_dir)
    resolved = materialize(
        resolve_offers(exported_offers, *tables.open("product_price", "warehouse_dim"))
    )
    is_valid = F.col("rejection").isNull()
    deduped_offers = _to_promotion_schema(
        get_latest_rows(
            resolved.filter(is_valid), OFFER_KEY, "discount_pct", "limit_quantity"
        ),
        "inserted",
    )
    source = _to_promotion_schema(
        get_latest_rows(tables["promotion"], OFFER_KEY, "promotion_id"), ACTION_KEPT
    )
    if table.is_empty:
        merge = partial(table.replace, (), _upsert_rows(source, deduped_offers))
    else:
        merge = partial(
            table.merge,
            _find_source_changes(source, table.read()).unionByName(deduped_offers),
            _apply_changes,
        )
    run_in_parallel(
        tables.spark,
        merge,
        partial(write_table, resolved.filter(~is_valid), out_dir, "rejected_offers"),
    )
    return table


def promotion_upsert(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the day's regional clearance offers into the stored promotion table, and return the table.

    The table has one row per price id and start time. The next run can read its previous discounts from it.
    """
    tables = Tables.of(spark, data)
    recommendations = AggregatedClearancePlan(tables, as_of, policy.clearance).offered
    calendar = offers.promotion_calendar(
        recommendations, as_of.run_date, policy.offers, "copies"
    )
    exported_offers = offers.fan_out_to_regions(calendar, policy.offers.regions)
    return (
        merge_offers(
            exported_offers, tables, out_dir or new_scratch_dir(spark, "tables")
        )
        .read()
        .drop("start_week")
    )
