from __future__ import annotations

import os
import time

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from sellby import build_session
from tests.messy import generate_messy_tables
from tests.support import write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Collected timestamps are converted to the process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()

# The tests run thousands of tiny tasks, whose runtime is dominated by code compilation and zeroing new memory.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that mimics large-data plans by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
