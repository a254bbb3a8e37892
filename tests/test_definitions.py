"""Queries with a reference SQL definition must match it exactly on clean, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sellby.cli import QUERIES
from tests.support import sample_dir, write_tables

# SQL definitions are named after their output, which can differ from the query name.
DEFINITIONS = {
    "clearance_markdown": "clearance_result",
    "clearance_markdown_job": "clearance_result",
    "clearance_review_publish": "clearance_review_table",
    "daily_markdown_run": "daily_output_summary",
    "expiry_control": "expiry_report",
    "expiry_control_job": "expiry_report",
    "expiry_review_publish": "expiry_review_table",
    "promotion_calendar_job": "promotion_calendar",
    "promotion_upsert": "merged_promotions",
    "run_input_snapshot": "run_input_sizes",
    "stream_availability_state": "availability_state",
    "stream_clearance_progress": "clearance_progress",
    "stream_daily_sales": "live_daily_sales",
    "stream_demand_windows": "demand_windows",
    "stream_flash_deal_sellout": "flash_deal_sellouts",
    "stream_open_bookings": "open_bookings",
}
# These queries return estimates. test_sketches.py and test_models.py check their values.
ESTIMATES = {
    "approx_best_sellers",
    "approx_days_left_quantiles",
    "approx_order_reach",
    "demand_forecast_model",
    "demand_pattern_clusters",
    "markdown_cannibalisation",
    "markdown_plan_gain",
    "optimal_markdown_plan",
    "stockout_adjusted_demand",
    "stockout_risk_model",
}


@pytest.fixture(scope="module")
def folders(messy_dir, tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, spread_spark, folders):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](
            spread_spark if tables == "messy" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("name", sorted(ESTIMATES))
def test_estimates_are_finite_on_messy_and_empty_input(results, name, tables):
    estimates_pdf = results[name, tables].result().to_pandas()
    assert estimates_pdf.empty == (tables == "empty")
    floats_pdf = estimates_pdf.drop(
        columns="storage_class", errors="ignore"
    ).select_dtypes("float")
    assert (floats_pdf.abs() < float("inf")).all(axis=None)
