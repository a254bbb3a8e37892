"""Tests for the CLI, run in-process against the test Spark session."""

from __future__ import annotations

import json

import pytest

from sellby.cli import QUERIES, main
from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK
from sellby.jobs.clearance import read_result
from sellby.maintenance.orders import order_history
from sellby.maintenance.sales import daily_sales_table
from tests.shop import NOW, make_shop_rows
from tests.support import values, write_tables

AS_OF = ["--as-of", "2022-07-30T15:00Z"]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path / "in", **make_shop_rows())


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_clearance_with_policy_and_lookup_overrides_feeds_uploads(
    spark, data_dir, tmp_path
):
    (tmp_path / "policy.json").write_text(
        json.dumps({"clearance": {"discount_cap": 20}})
    )
    (tmp_path / "floors.csv").write_text("sku,floor_price\n1,8.5\n")
    override_args = [
        "--policy",
        str(tmp_path / "policy.json"),
        "--price-floors",
        str(tmp_path / "floors.csv"),
    ]
    main(
        [
            "clearance",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            *AS_OF,
            *override_args,
        ]
    )
    assert values(read_result(spark, str(tmp_path)), "discount", "price_priority") == [
        (20, "Y")
    ]
    main(["uploads", "--out", str(tmp_path), *AS_OF, "--business-date", "2022-07-31"])
    (deals_csv,) = (tmp_path / "flash_deals" / "region=BA").glob("*.csv")
    assert (
        deals_csv.read_text()
        == "product_id,date,quantity,quantity_upper_limit,view_pos\n1,2022-07-31,10,31,99\n"
    )


def test_next_run_escalates_discounts_from_merged_offers(spark, data_dir, tmp_path):
    path_args = ["--data", data_dir, "--out", str(tmp_path)]
    (tmp_path / "policy.json").write_text(
        json.dumps({"clearance": {"escalate_unsold": True}})
    )
    next_run_args = [
        "--as-of",
        "2022-07-31T15:00Z",
        "--policy",
        str(tmp_path / "policy.json"),
    ]
    with pytest.raises(SystemExit, match="no offers have been merged"):
        main(
            ["clearance", *path_args, *next_run_args, "--merged-offers", str(tmp_path)]
        )

    main(["clearance", *path_args, *AS_OF])
    assert values(read_result(spark, str(tmp_path)), "discount") == [(25,)]
    main(["uploads", "--out", str(tmp_path), *AS_OF])
    main(["merge-offers", *path_args])
    main(["clearance", *path_args, *next_run_args, "--merged-offers", str(tmp_path)])
    assert values(read_result(spark, str(tmp_path)), "discount") == [(35,)]


def test_query_requires_as_of_and_writes_result(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="needs --as-of"):
        main(["query", "trailing_sales", "--data", data_dir])
    main(
        ["query", "trailing_sales", "--data", data_dir, "--out", str(tmp_path), *AS_OF]
    )
    assert values(spark.read.parquet(str(tmp_path / "results" / "trailing_sales"))) == [
        (1, 1, 5, 1, 5, 1)
    ]


def test_incremental_loads_update_order_history_and_daily_sales(
    spark, data_dir, tmp_path
):
    for command in ("merge-orders", "load-sales"):
        main(
            [
                command,
                f"{data_dir}/order_line.parquet",
                "--number",
                "0",
                "--out",
                str(tmp_path),
            ]
        )
    assert order_history(spark, str(tmp_path)).read().count() == 1
    assert values(daily_sales_table(spark, str(tmp_path)).read(), "units") == [(5,)]


def test_report_applies_same_policy_and_lookup_overrides_as_jobs(
    spark, data_dir, tmp_path
):
    (tmp_path / "policy.json").write_text(
        json.dumps({"clearance": {"discount_cap": 20}})
    )
    (tmp_path / "floors.csv").write_text("sku,floor_price\n1,8.5\n")
    override_args = [
        "--policy",
        str(tmp_path / "policy.json"),
        "--price-floors",
        str(tmp_path / "floors.csv"),
    ]
    main(
        [
            "query",
            "price_floor_breaches",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            *AS_OF,
            *override_args,
        ]
    )
    breaches_df = spark.read.parquet(str(tmp_path / "results" / "price_floor_breaches"))
    assert values(breaches_df, "discount", "floor_price", "allowed_discount") == [
        (20, 8.5, 15)
    ]


def test_streaming_query_requires_data_dir(spark):
    with pytest.raises(SystemExit, match="its only input is --data"):
        main(["query", "stream_daily_sales", "--catalog", "shop"])


def test_query_settings_are_described_validated_and_applied(
    spark, data_dir, tmp_path, capsys
):
    main(["describe", "clearance_pool_outlook"])
    assert capsys.readouterr().out.endswith("--set runs=30\n")
    query_args = [
        "query",
        "clearance_pool_outlook",
        "--data",
        data_dir,
        "--out",
        str(tmp_path),
        *AS_OF,
    ]
    with pytest.raises(SystemExit, match="has no setting days"):
        main([*query_args, "--set", "days=2"])
    main([*query_args, "--set", "runs=2"])
    assert (
        spark.read.parquet(str(tmp_path / "results" / "clearance_pool_outlook")).count()
        == 2
    )


def test_check_fails_on_late_load_or_frequent_data_quality_issue(spark, tmp_path):
    def run_check(name, **overrides):
        previous_day_rows = {
            "listing_history": [{"day": SNAPSHOT_CLOCK.day(-1)}],
            "inbound_item": [{"received_epoch": NOW - SECONDS_PER_DAY}],
        }
        input_dir = write_tables(
            tmp_path / name,
            **make_shop_rows(promotion=[{}], **previous_day_rows, **overrides),
        )
        main(["check", "--data", input_dir, "--out", str(tmp_path), *AS_OF])

    run_check("fit", order_line=[{"order_day": SNAPSHOT_CLOCK.day(-1)}])
    with pytest.raises(
        SystemExit, match=r"\(order_line: missing, stock_batch: no_expiry\)"
    ):
        run_check("unfit", stock_batch=[{"expire_epoch": 0}])


@pytest.mark.parametrize("end", ["tomorrow", "2022-07-30 07:00:00"])
def test_invalid_offer_window_writes_nothing(data_dir, tmp_path, end):
    window_args = ["--offer-window", "2022-07-30 08:00:00", end]
    with pytest.raises(SystemExit):
        main(
            [
                "expiry",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
                *AS_OF,
                *window_args,
            ]
        )
    assert not (tmp_path / "out").exists()
