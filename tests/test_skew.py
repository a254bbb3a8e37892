"""Data skew tests: a hot SKU with a third of the rows must be spread across multiple tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sellby import Tables, plans, reports, streaming
from sellby.definitions import render_definition_sql
from sellby.operators import running
from sellby.operators.intervals import find_overlapping_pairs
from sellby.operators.lookups import join_lookup
from sellby.reports.promotions import add_offer_sales
from sellby.sources.sinks import write_table
from sellby.streaming.flash_deals import find_sellouts
from tests.shop import EXPIRY, make_shop_tables
from tests.support import assert_same_rows, run_sql, values

NUM_ROWS = 30_000
NUM_SKUS = 500
# Lower the thresholds so a few thousand rows behave like many gigabytes: only the warehouse table can be broadcast.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def session(spark):
    scaled_session = spark.newSession()
    for name, value in SCALED_DOWN_CONF.items():
        scaled_session.conf.set(name, value)
    return scaled_session


@pytest.fixture(scope="module")
def skewed(session):
    row_id = F.col("id")
    return session.range(NUM_ROWS, numPartitions=8).withColumn(
        "sku", F.when(row_id % 3 == 0, 0).otherwise(row_id % NUM_SKUS)
    )


def test_join_lookup_splits_hot_key_across_partitions_unlike_plain_join(skewed):
    totals = skewed.groupBy("sku").count()

    def get_max_partition_rows(joined):
        return max(
            row_count
            for _, row_count in values(
                joined.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("id") >= 0))
            )
        )

    assert get_max_partition_rows(skewed.join(totals, "sku")) > NUM_ROWS / 3
    assert get_max_partition_rows(join_lookup(skewed, totals, ["sku"])) < NUM_ROWS / 6


@pytest.mark.parametrize(
    ("query", "batch_joins"),
    [
        (plans.clearance_markdown, 4),
        (plans.expiry_control, 4),
        (reports.waste_projection, 2),
    ],
)
def test_all_batch_joins_on_sku_use_aqe_skew_join(
    session, skewed, capsys, tmp_path, query, batch_joins
):
    single_sku_tables = make_shop_tables(session, product=[{"floor_price": 1.0}])
    locations = skewed.withColumn("location_no", F.col("id").cast("string"))
    keys_by_table = {
        "stock_batch": locations.withColumn("expire_epoch", EXPIRY + F.col("id")),
        "stock_balance": locations,
        "product_price": session.range(NUM_SKUS).select(
            F.col("id").alias("sku"), F.col("id").alias("price_id")
        ),
        "warehouse_dim": session.range(1),
    }

    def build_table(name):
        keys_df = keys_by_table.get(name, session.range(NUM_SKUS).toDF("sku"))
        template_df = single_sku_tables[name]
        field_defaults = zip(
            template_df.schema, template_df.first() or [None] * len(template_df.columns)
        )
        default_columns = {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in field_defaults
        }
        table_df = keys_df.withColumns(
            {
                column: value
                for column, value in default_columns.items()
                if column not in keys_df.columns
            }
        )
        # Materialize the table, or Spark would constant-fold the literal columns out of the join keys.
        return write_table(table_df, str(tmp_path), name)

    result = query(session, Tables(session, build_table))
    assert len(result.collect()) == NUM_ROWS
    result.explain()
    final_plan = capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]
    assert len(re.findall(r"Join\(skew=true\)", final_plan)) == batch_joins


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (plans.expiry_control, "expiry_report"),
        (reports.waste_projection, "waste_projection"),
        (reports.waste_scenarios, "waste_scenarios"),
        (streaming.stream_clearance_progress, "clearance_progress"),
    ],
)
def test_results_are_unchanged_when_running_totals_split_large_groups(
    spark, messy_dir, monkeypatch, query, definition
):
    monkeypatch.setattr(running, "LARGE_GROUP_ROWS", 0)
    assert_same_rows(
        query(spark, messy_dir), run_sql(messy_dir, render_definition_sql(definition))
    )


def test_overlap_join_spreads_single_key_across_partitions(session):
    row_id = F.col("id")
    periods = session.range(600).withColumns(
        {"key": F.floor(row_id / 1e9), "start": row_id, "end": row_id + 9_000}
    )
    pairs = find_overlapping_pairs(periods, "key", "id", "start", "end")
    partition_counts = [
        count for _, count in values(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 600 * 599 // 2
    assert max(partition_counts) < sum(partition_counts) / 3


def test_reports_avoid_join_fan_out_across_batches_forecasts_and_costs(spark):
    """The underlying clearance run has eight billion rows (batches x forecasts x costs)."""
    count = 2_000
    tables = make_shop_tables(
        spark,
        stock_batch=[{"batch_id": n, "expire_epoch": EXPIRY + n} for n in range(count)],
        forecast=[{"sold_this_week": n} for n in range(count)],
        cost_history=[{"avg_cost": 6 + n / count} for n in range(count)],
    )
    assert (
        values(reports.consolidated_offers(spark, tables), "merged_offers")
        == [(count,)] * 4
    )
    assert values(reports.clearance_funnel(spark, tables), "outcome", "batches") == [
        ("marked_down", count)
    ]


def test_offers_on_hot_sku_avoid_join_fan_out_with_orders(spark):
    """Each of the 200,000 offers covers up to 100,000 orders, so a naive range join would never finish."""
    count = 200_000
    duration = 100_000
    row_id = F.col("id")
    base_df = spark.range(count).withColumns(
        {"sku": F.floor(row_id / 1e9), "org": F.floor(row_id / 1e9)}
    )
    limits = {"max_order_quantity": F.lit(1), "limit_quantity": F.lit(9)}
    offers = base_df.withColumns(
        {"start_epoch": row_id, "end_epoch": row_id + duration, **limits}
    )
    lines = base_df.withColumns(
        {
            "order_id": row_id,
            "ordered_at": F.timestamp_seconds(row_id),
            "quantity": F.lit(2),
        }
    )
    expected_orders = F.least(F.lit(duration), count - row_id)

    sales = add_offer_sales(offers, lines.drop("id"))
    assert (
        sales.filter(
            (F.col("large_orders") == expected_orders)
            & (F.col("units") == expected_orders * 2)
        ).count()
        == count
    )
    sellouts = find_sellouts(offers, lines.drop("id"))
    assert (
        sellouts.filter(F.unix_seconds("sold_out_at") == row_id + 4).count()
        == count - 4
    )
