"""A daily demand model combining a listing's baseline, its category's discount response and its SKU's seasonality.

The trained model is a table with one row per listing, so it is saved as a table and fitted and applied with joins.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.functions.numeric import or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.models.response import (
    get_daily_discounts,
    get_sale_or_discount_days,
    expected_rate,
    fit_demand_curves,
)
from sellby.operators.demand import get_history_range, filter_purchases
from sellby.operators.rows import select_distinct
from sellby.policy import EVERY_DAY
from sellby.sources.sinks import write_table
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import materialize, new_scratch_dir

WEEK = timedelta(days=7)
# Units sold at which a SKU's own weekly seasonality has the same weight as the overall prior.
SEASONALITY_PRIOR_UNITS = 100


def weekday_factors(
    listing_days: DataFrame, start_date: date, day_count: int
) -> DataFrame:
    """Compute seven `weekday_factors` per SKU (Monday first, mean 1), normalized for how often each weekday occurs."""
    weekday_counts = Counter(
        (start_date + timedelta(days=offset)).weekday() for offset in range(day_count)
    )
    weights = F.lit(
        [
            day_count / WEEK.days / max(weekday_counts[weekday], 1)
            for weekday in EVERY_DAY
        ]
    )
    listing_days = listing_days.withColumn(
        "units", F.col("units") * weights[F.weekday("order_day")]
    )
    weekday_units = F.array(
        *(
            total("units", where=F.weekday("order_day") == weekday)
            for weekday in EVERY_DAY
        )
    )
    overall_totals = listing_days.agg(
        F.struct(weekday_units.alias("sold"), total("units").alias("units"))
    ).scalar()

    def compute_factor(sku_units: Column, overall_units: Column) -> Column:
        prior_share = (overall_units + 1) / (F.col("overall.units") + len(EVERY_DAY))
        return (
            len(EVERY_DAY)
            * (sku_units + SEASONALITY_PRIOR_UNITS * prior_share)
            / (F.col("units") + SEASONALITY_PRIOR_UNITS)
        )

    sku_totals = (
        listing_days.groupBy("sku")
        .agg(weekday_units.alias("sold"), total("units").alias("units"))
        .withColumn("overall", overall_totals)
    )
    return sku_totals.select(
        "sku",
        F.zip_with("sold", "overall.sold", compute_factor).alias("weekday_factors"),
    )


def train_demand_model(
    tables: Tables, end_date: date, history_days: int | None = None
) -> DataFrame:
    """Fit every listing purchased by `end_date`, using all history up to that date or the latest `history_days`.

    A listing that was inactive throughout the training window has level 0.
    """
    start_date, _ = get_history_range(tables["order_line"], end_date, history_days)
    day_count = (end_date - start_date).days + 1
    listing_days = materialize(get_sale_or_discount_days(tables, start_date, end_date))
    curves = fit_demand_curves(listing_days, tables["product"], day_count)
    return (
        select_distinct(
            filter_purchases(tables["order_line"], last=end_date), *LISTING_KEY
        )
        .join(curves, LISTING_KEY, "left")
        .join(weekday_factors(listing_days, start_date, day_count), "sku", "left")
        .fillna(0.0, ["level", "response"])
    )


def predict_demand(
    model: DataFrame, tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Return `predicted_units` per listing and day from `start_date` to `end_date`, given the planned promotions."""
    discounts = get_daily_discounts(
        *tables.open("promotion", "product_price"), start_date, end_date
    )
    weekday_factor = F.coalesce(
        F.col("weekday_factors")[F.weekday("order_day")], F.lit(1.0)
    )
    return (
        model.withColumn(
            "order_day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("rhythm", weekday_factor)
        .join(discounts, LISTING_DAY_KEY, "left")
        .select(
            *LISTING_DAY_KEY,
            (expected_rate(F.col("discount")) * F.col("rhythm")).alias(
                "predicted_units"
            ),
        )
    )


def demand_forecast_model(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    history_days: int | None = None,
) -> DataFrame:
    """Train and save the model with the last week held out, then score that week against a seasonal naive baseline.

    Returns one row per listing and holdout day, with actual, baseline (one week earlier) and predicted units.
    Predictions come from the saved `demand_model`, which is trained on the full history before the holdout week, or
    only the latest `history_days` of it if given.
    """
    tables = Tables.of(spark, data)
    holdout_start, holdout_end = as_of.history(WEEK.days)
    trained_model = train_demand_model(tables, holdout_end - WEEK, history_days)
    model = write_table(
        trained_model, out_dir or new_scratch_dir(spark, "models"), "demand_model"
    )

    is_holdout = F.col("order_day") >= F.lit(holdout_start)
    outcomes = (
        filter_purchases(tables["order_line"], holdout_start - WEEK, holdout_end)
        .withColumn(
            "scored_day",
            F.when(is_holdout, F.col("order_day")).otherwise(
                F.date_add("order_day", WEEK.days)
            ),
        )
        .groupBy(*LISTING_KEY, "scored_day")
        .agg(
            total("quantity", where=is_holdout).alias("actual"),
            total("quantity", where=~is_holdout).alias("baseline"),
        )
        .withColumnRenamed("scored_day", "order_day")
    )
    predictions = predict_demand(model, tables, holdout_start, holdout_end).join(
        outcomes, LISTING_DAY_KEY, "left"
    )
    return predictions.select(
        *LISTING_DAY_KEY,
        or_zero("actual").alias("actual_units"),
        or_zero("baseline").alias("baseline_units"),
        "predicted_units",
    )
