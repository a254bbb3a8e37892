"""Predict the daily stockout probability of each listing, to avoid offers on sold-out listings."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import or_zero
from sellby.keys import LISTING_KEY
from sellby.operators.availability import daily_states
from sellby.plans.availability import build_listing_calendar
from sellby.sources.sinks import claim_output
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import materialize, new_scratch_dir

FEATURES = ["was_out", "was_out_before", "stale", "log_out_rate", "log_out_rate_if_out"]
HOLDOUT_DAYS = 7
# Smoothing prior: a listing with no history starts at a stockout rate of one day in ten.
PRIOR_OUT_DAYS = 1
PRIOR_DAYS = 10


def add_risk_features(states: DataFrame) -> DataFrame:
    """Add features computed only from a listing's prior days. They are coarse to keep cardinality low."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("sales_day")
    prior_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    sold_out = F.col("sold_out").cast("double")
    prev_sold_out = or_zero(F.lag(sold_out).over(listing_window))
    days_since_prev = F.datediff("sales_day", F.lag("sales_day").over(listing_window))
    stockout_rate = (F.count_if("sold_out").over(prior_window) + PRIOR_OUT_DAYS) / (
        F.count("*").over(prior_window) + PRIOR_DAYS
    )
    log_stockout_rate = F.rint(F.log(stockout_rate) * 10) / 10
    return states.withColumns(
        {
            "was_out": prev_sold_out,
            "was_out_before": or_zero(F.lag(sold_out, 2).over(listing_window)),
            "stale": F.when(days_since_prev > 1, prev_sold_out).otherwise(0.0),
            "log_out_rate": log_stockout_rate,
            "log_out_rate_if_out": log_stockout_rate * prev_sold_out,
        }
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def count_cases(features: DataFrame, train_end: date) -> DataFrame:
    """Count days per combination of features and label. Days after `train_end` stay separate, keyed by `held_out`.

    This reduces the training set to a few thousand rows regardless of the history's length.
    """
    holdout_key = F.when(
        F.col("sales_day") > F.lit(train_end), F.struct(*LISTING_KEY, "sales_day")
    )
    return features.groupBy(
        *FEATURES, "sold_out", holdout_key.alias("held_out")
    ).count()


def train_risk_model(cases: DataFrame) -> LogisticRegressionModel:
    """Fit a count-weighted logistic regression. One pseudo-observation per class keeps it defined on empty input."""
    pseudo_counts = cases.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in FEATURES),
        F.col("id").cast("boolean").alias("sold_out"),
        F.lit(1).alias("count"),
    )
    weighted = (
        cases.select(pseudo_counts.columns)
        .unionByName(pseudo_counts)
        .groupBy(*FEATURES, F.col("sold_out").cast("double").alias("label"))
        .agg(F.sum("count").alias("count"))
    )
    return LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        _assemble_features(materialize(weighted))
    )


def predict_risk(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    scored = model.transform(_assemble_features(features))
    return scored.select(
        *LISTING_KEY,
        "sales_day",
        "sold_out",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def stockout_risk_model(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
) -> DataFrame:
    """Train and save the model with the last week held out, then score each holdout day from its prior days.

    Returns one row per listing and holdout day with a known state, with the predicted `risk` and actual `sold_out`.
    """
    calendar = build_listing_calendar(Tables.of(spark, data)).filter(
        F.col("sales_day") <= F.lit(as_of.day())
    )
    cases = materialize(
        count_cases(add_risk_features(daily_states(calendar)), as_of.day(-HOLDOUT_DAYS))
    )
    is_training = F.col("held_out").isNull()
    path = claim_output(
        spark, out_dir or new_scratch_dir(spark, "models"), "stockout_risk_model"
    )
    train_risk_model(cases.filter(is_training)).write().overwrite().save(path)
    holdout = cases.filter(~is_training).select("held_out.*", "sold_out", *FEATURES)
    return predict_risk(LogisticRegressionModel.load(path), holdout)
