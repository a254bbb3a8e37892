"""Tests that approximate reports match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from sellby import reports
from sellby.clock import SNAPSHOT_CLOCK
from tests.support import run_sql, sample_dir


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.1")


def test_order_reach(spark, data_dir, tmp_path):
    exact = run_sql(
        data_dir,
        """
        SELECT org, department, order_day + back AS day, count(*) AS lines,
               count(DISTINCT order_id) AS orders, count(DISTINCT sku) AS skus
        FROM (SELECT *, unnest(range(7))::INTEGER AS back FROM order_line WHERE payment_mode = 'F')
        GROUP BY ALL HAVING min(back) = 0
        """,
    ).to_pylist()
    estimates = {
        tuple(row[:3]): row
        for row in reports.approx_order_reach(spark, data_dir, str(tmp_path)).collect()
    }
    assert (
        len(estimates)
        == len(exact)
        == spark.read.parquet(str(tmp_path / "reach_sketches")).count()
    )
    for week in exact:
        estimate = estimates[week["org"], week["department"], week["day"]]
        assert estimate.row_count == week["lines"]
        assert estimate.approx_orders == pytest.approx(week["orders"], rel=0.05, abs=2)
        assert estimate.approx_skus == pytest.approx(week["skus"], rel=0.05, abs=2)


def test_days_left_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT warehouse_id, storage_class,
               list_sort(list((expire_epoch - 86400 * outbound_days - {SNAPSHOT_CLOCK.epoch}) / 86400)) AS days
        FROM stock_batch JOIN product USING (sku)
        WHERE expire_epoch <> 0 AND outbound_days IS NOT NULL
        GROUP BY ALL
        """,
    ).to_pylist()
    estimates = {
        tuple(row[:2]): row
        for row in reports.approx_days_left_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for group in exact:
        estimate = estimates[group["warehouse_id"], group["storage_class"]]
        days = group["days"]
        assert estimate.batch_rows == len(days)
        assert estimate.p10 <= estimate.p50 <= estimate.p90
        rank_tolerance = 0.01 * len(days) + 1
        for quantile, value in (
            (0.1, estimate.p10),
            (0.5, estimate.p50),
            (0.9, estimate.p90),
        ):
            assert value in days
            assert (
                bisect_left(days, value) + 1 - rank_tolerance
                <= quantile * len(days)
                <= bisect_right(days, value) + rank_tolerance
            )


def test_best_sellers(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT org, sku, count(*) AS lines, (sum(count(*)) OVER (PARTITION BY org))::BIGINT AS org_lines
        FROM order_line WHERE payment_mode = 'F' GROUP BY org, sku
        """,
    ).to_pylist()
    estimates = {
        (row.org, row.sku): row
        for row in reports.approx_best_sellers(spark, data_dir).collect()
    }
    for listing in exact:
        lines = listing["lines"]
        org_lines = listing["org_lines"]
        if row := estimates.pop((listing["org"], listing["sku"]), None):
            assert row.org_rows == org_lines
            assert lines >= 0.003 * org_lines
            assert abs(row.approx_rows - lines) <= 0.001 * org_lines
        else:
            assert lines < 0.005 * org_lines
    assert not estimates
