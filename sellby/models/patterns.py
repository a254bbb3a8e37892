"""Cluster SKUs by weekday sales profile to help choose their promotion days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import bigint_lit, total
from sellby.operators.demand import filter_purchases
from sellby.policy import EVERY_DAY
from sellby.sources.tables import Inputs, read_table
from sellby.workspace import materialize

# Minimum units sold for a meaningful estimate of weekly seasonality.
MIN_UNITS = 50
SEED = 7


def build_weekday_profiles(order_lines: DataFrame) -> DataFrame:
    """Return a `profile` of seven weekday shares and the `peak_weekday` (Monday = 0) per SKU with enough `units`."""
    weekday_units = F.array(
        *(
            total("quantity", where=F.weekday("order_day") == weekday)
            for weekday in EVERY_DAY
        )
    )
    return (
        order_lines.groupBy("sku")
        .agg(F.sum("quantity").alias("units"), weekday_units.alias("sold"))
        .filter(F.col("units") >= MIN_UNITS)
        .select(
            "sku",
            "units",
            (F.array_position("sold", F.array_max("sold")) - 1).alias("peak_weekday"),
            F.transform("sold", lambda units: units / F.col("units")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign k-means clusters and add each profile's squared `distance` from its cluster centroid."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", bigint_lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        assignments = (
            KMeans(k=clusters, seed=SEED, predictionCol="cluster")
            .fit(vectors)
            .transform(vectors)
        )
    profile = F.col("profile")
    centroid = F.col("centre")
    # One row per cluster, so small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(profile[day]) for day in EVERY_DAY)).alias("centre")
    )
    squared_distance = sum((profile[day] - centroid[day]) ** 2 for day in EVERY_DAY)
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "sku",
        "units",
        "peak_weekday",
        F.col("cluster").cast("bigint"),
        squared_distance.alias("distance"),
    )


def demand_pattern_clusters(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    clusters: int = 4,
) -> DataFrame:
    """Cluster SKUs by their weekday sales profile over the last five weeks.

    Returns one row per SKU that sold at least `MIN_UNITS`. A large `distance` indicates a poor fit to the cluster.
    """
    order_lines = filter_purchases(
        read_table(spark, data, "order_line"), *as_of.history()
    )
    return cluster_profiles(build_weekday_profiles(order_lines), clusters)
