"""Tests that results built on intermediate tables remain readable after executor loss."""

from __future__ import annotations

import pytest

from sellby import models, reports
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        reports.sku_abc_classes,
        reports.bundle_partners,
        models.stockout_adjusted_demand,
        models.demand_pattern_clusters,
    ],
)
def test_result_is_readable_after_executor_loss(spark, messy_dir, query):
    result = query(spark, messy_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert expected.num_rows
    assert_same_rows(result, expected)
