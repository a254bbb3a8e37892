"""Tests for job outputs, reruns and recovery from interrupted runs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sellby import Tables, plans
from sellby.clock import SNAPSHOT_CLOCK
from sellby.jobs import (
    clearance,
    daily,
    expiry,
    promotion_calendar_job,
    run_input_snapshot,
    uploads,
)
from sellby.jobs.run import Run
from sellby.operators.offers import CLEARANCE_UPLOAD_SCHEMA
from sellby.policy import DEFAULT_POLICY, REGIONS
from sellby.sources import tables as table_sources
from sellby.sources.schemas import SchemaMismatchError
from sellby.sources.sinks import publish_review_table
from tests.shop import make_shop_tables, make_shop_rows
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    values,
    write_tables,
)

EXPECTED_WRITE_SUMMARY = [
    ("clearance_result", "ALL", 1, 1, 100),
    ("expiry_report", "ALL", 1, 1, 50),
    ("expiry_upload", "ALL", 1, 1, 50),
    ("flash_deals", "BA", 1, 1, 31),
    ("prices", "BA", 4, 1, 103),
]


@pytest.fixture
def run(spark, tmp_path):
    return Run(make_shop_tables(spark), str(tmp_path), SNAPSHOT_CLOCK)


def read_csv_lines(csv_dir):
    return [
        line
        for file in sorted(csv_dir.glob("*.csv"))
        for line in file.read_text().splitlines()
    ]


def get_write_summary(run):
    summary = values(daily.summarize_outputs(run))
    assert len(summary) == 3 + 2 * len(REGIONS)
    return [row for row in summary if row[2]]


def test_expiry_control_overwrites_only_its_own_outputs(run, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        assert expiry.run_expiry_control(run).count() == 1
    assert read_csv_lines(tmp_path / "expiry_upload") == [
        "sales_org_id,product_id,discount_percentage,special_price,max_order_quantity,start_time,end_time,"
        "is_lighting_deal,price_priority,reason,limit_quantity",
        "1,1,10,1.0,5,2022-07-30 00:01:00,2022-08-01 23:59:00,Y,N,Expiring Control,50",
    ]
    stages = {path.name for path in (tmp_path / "stages").iterdir()}
    assert stages == {"bookings", "sales_with_availability", "run_rates"}
    assert run.spark.read.parquet(str(tmp_path / "expiry_review")).count() == 1
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_empty_clearance_pool_produces_empty_outputs(run, tmp_path):
    assert clearance.run_clearance(
        replace(run, tables=make_shop_tables(run.spark, stock_batch=[]))
    ).isEmpty()
    assert len(read_csv_lines(tmp_path / "clearance_result")) == 1
    assert not (tmp_path / "clearance_audit").exists()


def test_clearance_can_write_intermediate_columns_for_audit(run, tmp_path):
    assert values(clearance.run_clearance(run, keep_workings=True), "discount") == [
        (25,)
    ]
    audit_df = run.spark.read.csv(
        str(tmp_path / "clearance_audit"), header=True, inferSchema=True
    )
    assert values(audit_df, "cost", "avg_cost", "price_code", "sold_this_week") == [
        (6, 5, None, 35)
    ]


def test_audit_has_row_per_forecast_and_cost_and_rerun_overwrites_it(spark, tmp_path):
    revised_tables = make_shop_tables(
        spark,
        forecast=[{}, {"sold_this_week": 70}],
        cost_history=[{}, {"avg_cost": 8.0}],
    )
    audit_df = clearance.clearance_audit_snapshot(spark, revised_tables, str(tmp_path))
    assert values(audit_df, "sold_this_week", "daily_rate", "avg_cost", "discount") == [
        (35, 3, 5, 25),
        (35, 3, 8, 10),
        (70, 5, 5, 25),
        (70, 5, 8, 10),
    ]
    result_df = clearance.read_result(spark, str(tmp_path))
    assert_same_rows(audit_df.select(result_df.columns), result_df)
    unsold_audit_df = clearance.clearance_audit_snapshot(
        spark, make_shop_tables(spark, order_line=[]), str(tmp_path)
    )
    assert values(unsold_audit_df, "units_2d", "units_4d", "days_2d", "days_4d") == [
        (0, 0, None, None)
    ]


@pytest.mark.parametrize("code", ["", " ", '\r"a",\\"\r\n\tb\n\\'])
def test_audit_snapshot_round_trips_strings_with_lookup_overrides(spark, code):
    tables = make_shop_tables(
        spark,
        product=[{"name": f" {code}", "name_en": "🥬 "}],
        product_price=[{"price_code": code}],
    )
    floors_df = make_df(spark, "sku long, floor_price double", [(1, 9.0)])
    audit_df = clearance.clearance_audit_snapshot(
        spark, tables.replacing(price_floors=floors_df)
    )
    assert values(audit_df, "sku_name", "price_code", "segment", "floor_price") == [
        (f" {code}<br>🥬 ", code, "korean", 9)
    ]


def test_republishing_overwrites_date_partition_even_with_empty_input(
    spread_spark, tmp_path
):
    def publish(day_offset, *skus):
        df = make_df(spread_spark, "sku long", [(sku,) for sku in skus])
        return values(
            publish_review_table(
                df, str(tmp_path), "review", SNAPSHOT_CLOCK.day(day_offset)
            )
        )

    previous_day_rows = publish(-1, 1, 1)
    assert (
        publish(0, 2)
        == publish(0, 2)
        == [*previous_day_rows, (SNAPSHOT_CLOCK.day(), 2)]
    )
    assert publish(0) == previous_day_rows


def test_regional_rerun_leaves_no_stale_offers(spread_spark, tmp_path):
    run = Run(make_shop_tables(spread_spark), str(tmp_path), SNAPSHOT_CLOCK)
    result_df = clearance.run_clearance(run)
    uploads.run_uploads(run, result_df)
    prices_df, deals_df = uploads.run_uploads(run, result_df.replace(1, 7, "org"))
    assert (
        values(deals_df, "region")
        == sorted(set(values(prices_df, "region")))
        == [("MA",), ("NY",)]
    )
    header = ",".join(CLEARANCE_UPLOAD_SCHEMA.names)
    assert (
        read_csv_lines(tmp_path / "prices" / "region=BA")
        == read_csv_lines(tmp_path / "prices" / "region=MA")[:1]
        == [header]
    )


def test_promotion_calendar_reads_manually_edited_result(run, tmp_path):
    clearance.run_clearance(run)
    (result_csv,) = (tmp_path / "clearance_result").glob("*.csv")
    result_csv.write_text(result_csv.read_text().replace(",25,", ",15,"))
    calendar_df = promotion_calendar_job(
        run.spark, "unused", SNAPSHOT_CLOCK.shifted(1), result_dir=run.out_dir
    )
    assert values(calendar_df, "start_time", "discount_percentage")[0] == (
        "2022-07-31 12:00:00",
        15,
    )


def test_invalid_manual_edit_blocks_uploads(run, tmp_path):
    daily.run_day(run, hold_uploads=True)
    (result_csv,) = (tmp_path / "clearance_result").glob("*.csv")
    result_csv.write_text(result_csv.read_text().replace(",25,", ",250,"))
    with pytest.raises(
        clearance.InvalidResultError, match="sku 1 in org 1 breaks 'discount BETWEEN"
    ):
        daily.run_day(run)
    assert not (tmp_path / "prices").exists()


def test_source_schema_mismatch_fails_before_any_write(run, tmp_path):
    tables = Tables(run.spark, lambda name: run.tables[name].drop("available"))
    with pytest.raises(SchemaMismatchError, match="listing_history"):
        daily.run_day(replace(run, tables=tables))
    assert not list(tmp_path.iterdir())


def test_restart_keeps_completed_outputs_and_rewrites_partial_output(
    run, tmp_path, monkeypatch
):
    original_write_prices = uploads.write_regional_prices

    def write_duplicates_and_fail(failing_run, result_df):
        original_write_prices(failing_run, result_df.union(result_df))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(uploads, "write_regional_prices", write_duplicates_and_fail)
        daily.run_day(run)
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "prices" not in path.parts
    }

    daily.run_day(run)

    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert get_write_summary(run) == EXPECTED_WRITE_SUMMARY


def test_rerun_writes_deferred_uploads_and_policy_change_recomputes_outputs(
    run, tmp_path
):
    daily.run_day(run, hold_uploads=True)
    assert not (tmp_path / "prices").exists()
    daily.run_day(run)
    assert get_write_summary(run) == EXPECTED_WRITE_SUMMARY
    daily.run_day(
        replace(
            run, policy=DEFAULT_POLICY.overridden({"clearance": {"discount_cap": 15}})
        )
    )
    assert {
        line.split(",")[2]
        for line in read_csv_lines(tmp_path / "prices" / "region=BA")[1:]
    } == {"15"}


def test_source_correction_propagates_to_all_outputs_only_on_full_refresh(run):
    daily.run_day(replace(run, tables=make_shop_tables(run.spark, stock_batch=[])))
    with pytest.raises(daily.InputsChangedError):
        daily.run_day(run)
    daily.run_day(run, keep_finished=True)
    assert get_write_summary(run) == []
    daily.run_day(run, afresh=True)
    assert get_write_summary(run) == EXPECTED_WRITE_SUMMARY


def test_restart_keeps_manual_edits_but_rejects_changed_lookup_or_source_file(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in put", **make_shop_rows())
    out_dir = tmp_path / "out"

    def run_day(hold_uploads=False, **lookups):
        daily.run_day(
            Run(
                Tables.from_folder(spark, data_dir).replacing(**lookups),
                str(out_dir),
                SNAPSHOT_CLOCK,
            ),
            hold_uploads,
        )

    run_day(hold_uploads=True)
    (result_csv,) = (out_dir / "clearance_result").glob("*.csv")
    result_csv.write_text(result_csv.read_text().replace(",25,", ",15,"))
    original_mtimes = get_file_mtimes(out_dir)
    with pytest.raises(daily.InputsChangedError):
        run_day(
            exemptions=make_df(
                spark, "sku long, exempt_from string", [(1, "clearance")]
            )
        )
    assert get_file_mtimes(out_dir) == original_mtimes
    run_day()
    assert {
        line.split(",")[2]
        for line in read_csv_lines(out_dir / "prices" / "region=BA")[1:]
    } == {"15"}
    write_tables(
        tmp_path / "in put", **make_shop_rows(product=[{"exempt_from": "clearance"}])
    )
    with pytest.raises(daily.InputsChangedError):
        run_day()


def test_fingerprint_detects_changes_with_distributed_file_listing(
    spark, tmp_path, monkeypatch
):
    def compute_fingerprint():
        return Tables.from_folder(spark, str(tmp_path)).fingerprint(
            "product", "inventory"
        )

    monkeypatch.setattr(table_sources, "FEW_FILES", 1)
    write_tables(tmp_path, **make_shop_rows())
    original_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == original_fingerprint
    write_tables(tmp_path, **make_shop_rows(inventory=[]))
    assert compute_fingerprint() != original_fingerprint


def test_input_snapshot_produces_same_results_as_full_tables(
    spark, messy_dir, tmp_path
):
    as_of = SNAPSHOT_CLOCK.shifted(-1)
    policy = DEFAULT_POLICY.overridden({"expiry": {"run_rate_days": 6}})
    snapshot_row_counts = dict(
        values(run_input_snapshot(spark, messy_dir, str(tmp_path), as_of, policy))
    )
    assert (
        snapshot_row_counts["order_line"]
        < Tables.from_folder(spark, messy_dir)["order_line"].count()
    )
    for query in (plans.expiry_control, plans.clearance_markdown):
        assert_same_rows(
            *(
                query(spark, data_dir, as_of, policy)
                for data_dir in (str(tmp_path), messy_dir)
            )
        )
