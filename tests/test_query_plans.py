"""Tests that query plans scale: predicate pushdown, column pruning, equi-joins and no Python workers."""

from __future__ import annotations

import re

import pytest

from sellby import plans, reports
from sellby.sources import tables
from tests.messy import WAREHOUSES

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


@pytest.fixture
def explained(spread_spark, messy_dir, capsys):
    def explain(query):
        query(spread_spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [block for block in plan.split("\n\n") if f"{table}.parquet]" in block]


@pytest.mark.parametrize(
    "query",
    [
        plans.clearance_markdown,
        plans.expiry_batches,
        plans.sku_master,
        plans.expiry_control,
        reports.overlapping_promotions,
        reports.promotion_sales,
        reports.promotion_uplift,
        reports.realised_margin,
        reports.stock_transfer_plan,
        reports.markdown_path,
    ],
)
def test_plan_has_no_unchecked_broadcasts_or_unscalable_operators(
    explained, monkeypatch, query
):
    monkeypatch.setattr(tables, "BROADCAST_WAREHOUSES", len(WAREHOUSES) - 1)
    plan = explained(query)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "query",
    [plans.clearance_markdown, plans.expiry_control, reports.hourly_demand_profile],
)
def test_single_key_joins_on_warehouse_or_org_are_broadcast(
    explained, monkeypatch, query
):
    monkeypatch.setattr(tables, "BROADCAST_WAREHOUSES", len(WAREHOUSES))
    join_strategies = re.findall(
        r"(\w+Join)\nLeft keys \[1\]: \[(?:warehouse_id|org)#", explained(query)
    )
    assert set(join_strategies) == {"BroadcastHashJoin"}


def test_clearance_pushes_down_order_filters_and_prunes_columns(explained):
    order_scans = find_table_scans(explained(plans.clearance_markdown), "order_line")
    assert len(order_scans) == 2
    for scan in order_scans:
        assert "EqualTo(payment_mode,F)" in scan
        assert re.search(r"GreaterThanOrEqual\((order|delivery)_day,2022-07-2", scan)
        assert "Output [5]" in scan


def test_expiry_control_reads_only_recent_snapshots(explained):
    (scan,) = find_table_scans(
        explained(plans.sales_with_availability), "listing_history"
    )
    assert "GreaterThanOrEqual(created_at" in scan


def test_promotion_calendar_adds_no_shuffle(explained):
    clearance_plan = explained(plans.clearance_markdown)
    calendar_plan = explained(plans.promotion_calendar)
    assert (
        calendar_plan.count(") Exchange\n") == clearance_plan.count(") Exchange\n") > 0
    )
    assert not UNSCALABLE_OPERATOR_PATTERN.search(calendar_plan)


def test_top_n_limit_is_applied_before_shuffle(explained):
    assert re.search(
        r"row_number\(\), 10, Partial", explained(reports.top_expiry_risks)
    )


def test_names_exemptions_and_floor_prices_share_one_product_scan(explained):
    assert len(find_table_scans(explained(plans.clearance_markdown), "product")) == 3


def test_promotion_sales_reads_offers_once_and_pushes_down_order_time_range(explained):
    plan = explained(reports.promotion_sales)
    assert not find_table_scans(plan, "promotion") and not find_table_scans(
        plan, "product_price"
    )
    for scan in find_table_scans(plan, "order_line"):
        assert (
            "GreaterThanOrEqual(ordered_at" in scan
            and "LessThanOrEqual(ordered_at" in scan
        )
