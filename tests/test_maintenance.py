"""Tests that incrementally maintained tables match a full rebuild."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK
from sellby.maintenance import (
    orders,
    promotion_upsert,
    source_freshness,
    source_validation,
)
from sellby.maintenance.costs import (
    daily_costs,
    collapse_into_periods,
    merge_cost_snapshots,
)
from sellby.maintenance.orders import (
    LINE_SCHEMA,
    merge_delivery,
    order_history,
    read_matching_partitions,
)
from sellby.maintenance.sales import apply_sales_load
from sellby.operators.demand import aggregate_daily_units, filter_order_window
from sellby.sources import store
from sellby.sources.files import ControlFiles
from sellby.sources.tables import read_table
from tests.messy import generate_messy_tables
from tests.shop import make_shop_tables, make_shop_rows, make_default_row
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_source_df,
    values,
    write_tables,
)

ORDER_LINES = generate_messy_tables(seed=2)["order_line"]


def make_order_lines_df(spark, *overrides):
    return make_source_df(
        spark,
        "order_line",
        [make_default_row("order_line", **override) for override in overrides],
    )


@pytest.mark.parametrize("broadcast", [orders.BROADCAST_LINES, 0])
@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1)])
def test_merge_delivery_is_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch, order, broadcast
):
    monkeypatch.setattr(orders, "BROADCAST_LINES", broadcast)
    for delivery_id in order:
        history = merge_delivery(
            make_source_df(spark, "order_line", ORDER_LINES[delivery_id::3]),
            str(tmp_path),
            delivery_id,
        )
    valid_lines = [
        line
        for line in ORDER_LINES
        if line["quantity"] is not None
        and (line["delivery_day"] or line["order_day"]) >= line["order_day"]
    ]
    latest_lines = {
        line["line_id"]: line
        for line in sorted(valid_lines, key=lambda line: line["loaded_at"])
    }
    assert_same_rows(
        history.read(),
        make_source_df(spark, "order_line", latest_lines.values()).select(
            LINE_SCHEMA.names
        ),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "order_quarantine"))
    assert quarantine_df.count() == len(ORDER_LINES) - len(valid_lines)
    assert set(values(quarantine_df, "reason")) == {
        ("no_quantity",),
        ("delivered_before_ordered",),
    }


def test_changing_order_day_removes_line_from_old_partition(spark, tmp_path):
    merge_delivery(make_order_lines_df(spark, {}), str(tmp_path), 0)
    merge_delivery(make_order_lines_df(spark), str(tmp_path), 1)
    moved_line = {
        "order_day": SNAPSHOT_CLOCK.day(-3),
        "loaded_at": SNAPSHOT_CLOCK.instant,
    }
    history = merge_delivery(make_order_lines_df(spark, moved_line), str(tmp_path), 2)
    assert values(history.read(), "order_day") == [(SNAPSHOT_CLOCK.day(-3),)]
    assert [folder.rsplit("/")[-1] for folder in history.superseded_folders()] == [
        "order_day=2022-07-28"
    ]


def test_late_correction_reads_only_matching_partitions_and_rewrites_only_changed_ones(
    spark, tmp_path
):
    existing_lines = [
        {"line_id": day << orders.BLOCK_BITS, "order_day": SNAPSHOT_CLOCK.day(day - 12)}
        for day in range(10)
    ]
    history = merge_delivery(
        make_order_lines_df(spark, *existing_lines), str(tmp_path), 0
    )
    delivery_df = make_order_lines_df(
        spark,
        {**existing_lines[0], "quantity": 9, "loaded_at": SNAPSHOT_CLOCK.instant},
        existing_lines[9],
    )
    scanned_partitions = {
        path.split("/")[-2]
        for path in read_matching_partitions(history, delivery_df).inputFiles()
    }
    assert scanned_partitions == {"order_day=2022-07-18", "order_day=2022-07-27"}
    history = merge_delivery(delivery_df, str(tmp_path), 1)
    assert [folder.rsplit("/")[-1] for folder in history.superseded_folders()] == [
        "order_day=2022-07-18"
    ]
    assert values(history.read(), "quantity") == [(5,)] * 9 + [(9,)]


def test_interrupted_merge_preserves_previous_state(spark, tmp_path, monkeypatch):
    merge_delivery(make_order_lines_df(spark, {}), str(tmp_path), 0)
    correction_df = make_order_lines_df(
        spark, {"quantity": 9, "loaded_at": SNAPSHOT_CLOCK.instant}
    )

    def fail_publish(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ControlFiles, "publish", fail_publish)
        merge_delivery(correction_df, str(tmp_path), 1)
    assert values(order_history(spark, str(tmp_path)).read(), "quantity") == [(5,)]
    assert values(
        merge_delivery(correction_df, str(tmp_path), 1).read(), "quantity"
    ) == [(9,)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = order_history(spark, str(tmp_path))
    second_writer = order_history(spark, str(tmp_path))
    first_writer.replace((), make_order_lines_df(spark, {}))
    with pytest.raises(FileExistsError):
        second_writer.replace((), make_order_lines_df(spark, {"quantity": 9}))


def test_appends_are_idempotent_and_compacted_over_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_APPENDS", 2)
    table = order_history(spark, str(tmp_path))
    for load_id in (0, 1, 1, 2, 3):
        table.append(make_order_lines_df(spark, {"line_id": load_id}), load_id)
    assert values(table.read(), "line_id") == [(0,), (1,), (2,), (3,)]
    assert len(table.read().inputFiles()) == 2


def test_sales_loads_are_idempotent_and_order_independent(spark, tmp_path):
    for load_id in (2, 0, 2, 1, 0):
        table = apply_sales_load(
            make_source_df(spark, "order_line", ORDER_LINES[load_id::3]),
            str(tmp_path),
            load_id,
        )
    expected_df = aggregate_daily_units(
        filter_order_window(make_source_df(spark, "order_line", ORDER_LINES))
    )
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_late_row_rewrites_only_its_partition(spark, tmp_path):
    apply_sales_load(
        make_order_lines_df(spark, {}, {"order_day": SNAPSHOT_CLOCK.day(-9)}),
        str(tmp_path),
        0,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    table = apply_sales_load(
        make_order_lines_df(spark, {"order_day": SNAPSHOT_CLOCK.day(-9)}),
        str(tmp_path),
        1,
    )
    written_partitions = {
        path.parent.name
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    }
    assert written_partitions == {"order_day=2022-07-21"}
    assert values(table.read(), "units", "first_load", "last_load") == [
        (5, 0, 0),
        (10, 0, 1),
    ]


def test_cost_periods_are_independent_of_merge_cutoffs(spark, messy_dir, tmp_path):
    costs_df = read_table(spark, messy_dir, "cost_history")
    for cutoff in (
        SNAPSHOT_CLOCK.day(-99),
        SNAPSHOT_CLOCK.day(-4),
        SNAPSHOT_CLOCK.day(-4),
        SNAPSHOT_CLOCK.day(-1),
        None,
        None,
    ):
        table = merge_cost_snapshots(costs_df, str(tmp_path), cutoff)
    expected_df = collapse_into_periods(daily_costs(costs_df)).drop("days")
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_cost_periods_with_late_rows_match_full_rebuild(spark, messy_dir, tmp_path):
    costs_df = read_table(spark, messy_dir, "cost_history")
    hash_bucket = F.pmod(F.xxhash64(*costs_df.columns), F.lit(3))
    for delivery_id in range(3):
        table = merge_cost_snapshots(
            costs_df.filter(hash_bucket == delivery_id), str(tmp_path)
        )
    expected_df = collapse_into_periods(daily_costs(costs_df))
    assert_same_rows(
        *(
            periods_df.select(expected_df.columns).drop("days")
            for periods_df in (table.read(), expected_df)
        )
    )


def test_upsert_applies_new_and_updated_promotions(spark, tmp_path):
    initial_promotions = [{"start_epoch": 0}]
    promotion_upsert(
        spark, make_shop_tables(spark, promotion=initial_promotions), str(tmp_path)
    )
    updated_promotions = [
        *initial_promotions,
        {"promotion_id": 2, "start_epoch": 0, "discount_pct": 30.0},
        {"promotion_id": 3, "start_epoch": 9},
    ]
    merged_rows = values(
        promotion_upsert(
            spark, make_shop_tables(spark, promotion=updated_promotions), str(tmp_path)
        ),
        "action",
        "discount_pct",
    )
    assert merged_rows == [("kept", 20), ("kept", 30)] + [("updated", 25)] * 4


def test_promotion_upsert_is_idempotent_and_records_rejection_reasons(spark, tmp_path):
    new_york_overrides = {
        "warehouse_dim": [{"org": 7, "map_org": 7}],
        "product_price": [{"org": 7}],
    }
    data_dir = write_tables(
        tmp_path / "in",
        **make_shop_rows(promotion=[{"start_epoch": 0}], **new_york_overrides),
    )
    first_run_df = promotion_upsert(spark, data_dir, str(tmp_path))
    assert values(first_run_df, "action") == [("inserted",)] * 3 + [("kept",)]
    rerun_df = promotion_upsert(spark, data_dir, str(tmp_path))
    assert_same_rows(rerun_df.drop("action"), first_run_df.drop("action"))
    assert (
        values(
            spark.read.parquet(str(tmp_path / "rejected_offers")), "org", "rejection"
        )
        == [(12, "no_price")] * 3
    )


def test_validation_writes_offending_keys(spark, tmp_path):
    invalid_rows = make_shop_rows(
        order_line=[{"sku": 9}] * 3, inbound_item=[{"warehouse_id": None}]
    )
    source_validation(
        spark, write_tables(tmp_path / "in", **invalid_rows), str(tmp_path)
    )
    violations = values(spark.read.parquet(str(tmp_path / "source_faults")))
    assert [
        (table, rule, json.loads(key), row_count)
        for table, rule, key, row_count in violations
    ] == [
        ("inbound_item", "unknown_warehouse", {"warehouse_id": None}, 1),
        ("order_line", "repeated_key", {"line_id": 1}, 2),
        ("order_line", "unknown_sku", {"sku": 9}, 3),
    ]


@pytest.mark.parametrize(
    ("yesterday", "newest", "verdict"),
    [(2, -1, "fresh"), (1, -1, "thin"), (0, -2, "missing")],
)
def test_freshness_compares_row_count_to_trailing_four_week_median(
    spark, yesterday, newest, verdict
):
    row_counts = {-30: 99, -29: 4, -3: 50, -2: 1, -1: yesterday, 0: 9}
    lines = [
        {"order_day": SNAPSHOT_CLOCK.day(offset)}
        for offset, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    freshness_df = source_freshness(
        spark, make_shop_tables(spark, order_line=lines)
    ).filter("table_name = 'order_line'")
    assert values(freshness_df, "newest_day", "usual_rows", "verdict") == [
        (SNAPSHOT_CLOCK.day(newest), 4, verdict)
    ]
