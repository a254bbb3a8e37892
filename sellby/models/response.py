"""Estimate the sales response to discounts, using listing fixed effects to avoid bias from best sellers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import (
    SECONDS_PER_DAY,
    HISTORY_DAYS,
    SNAPSHOT_CLOCK,
    RunClock,
    midnight_epoch,
)
from sellby.functions.numeric import clamp_non_negative, or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.operators.catalog import attach_listing_keys
from sellby.operators.days import aggregate_daily
from sellby.operators.demand import select_line_units, filter_purchases
from sellby.operators.lookups import join_lookup
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import materialize

# Each day's discount is sampled at 23:30 UTC, which falls in every org's afternoon or evening peak.
SAMPLE_OFFSET_SECONDS = SECONDS_PER_DAY - 1_800

# Candidate responses for the grid search, and the prior standard deviation of a category's around the pooled one.
RESPONSE_GRID = (
    *(step / 4 for step in range(24)),
    6.0,
    7.0,
    8.0,
    9.0,
    10.0,
    12.0,
    15.0,
)
RESPONSE_PRIOR_SCALE = 1.0
# Pseudocount for a listing with no sales, so that it gets a small non-zero rate.
PRIOR_UNITS = 0.5


def get_daily_discounts(
    promotion: DataFrame, product_price: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the maximum `discount`, as a fraction, per listing and promotion day from `start_date` to `end_date`."""
    first_sample_epoch = midnight_epoch(start_date) + SAMPLE_OFFSET_SECONDS
    start_offset = clamp_non_negative(
        F.ceil((F.col("start_epoch") - first_sample_epoch) / SECONDS_PER_DAY)
    )
    end_offset = F.least(
        F.ceil((F.col("end_epoch") - first_sample_epoch) / SECONDS_PER_DAY) - 1,
        F.lit((end_date - start_date).days),
    )
    max_discounts = (
        promotion.dropna(subset=["discount_pct", "end_epoch"])
        .filter(start_offset <= end_offset)
        .withColumn("offset", F.explode(F.sequence(start_offset, end_offset)))
        .groupBy(
            "price_id",
            F.date_add(F.lit(start_date), F.col("offset").cast("int")).alias(
                "order_day"
            ),
        )
        .agg((F.max("discount_pct") / 100).alias("discount"))
    )
    return attach_listing_keys(max_discounts, product_price).select(
        *LISTING_DAY_KEY, "discount"
    )


def get_sale_or_discount_days(
    tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Return the listing days with `units` or a `discount`. The result is sparse: omitted days count as zeros."""
    promotion, product_price, order_lines = tables.open(
        "promotion", "product_price", "order_line"
    )
    discounts = get_daily_discounts(promotion, product_price, start_date, end_date)
    events = select_line_units(
        filter_purchases(order_lines, start_date, end_date)
    ).unionByName(discounts, allowMissingColumns=True)
    return aggregate_daily(
        events, LISTING_KEY, "order_day", units=F.sum, discount=F.max
    ).fillna(0, ["units", "discount"])


def discount_elasticity(
    spark: SparkSession, data: Inputs, as_of: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Estimate each category's least-squares slope of log(1 + units) on the discount, with an intercept per listing.

    Every listing is observed on each day of the last five weeks. A `slope` of 2 means that ten percentage points of
    discount raise 1 + units by about 22%. It is null for a category whose discounts never varied.
    """
    tables = Tables.of(spark, data)
    x, y = F.col("discount"), F.log1p("units")
    discount_varies = (F.min(x) != F.max(x)) | (
        (F.count("*") < HISTORY_DAYS) & (F.max(x) != 0)
    )
    moments = (
        get_sale_or_discount_days(tables, *as_of.history())
        .groupBy(LISTING_KEY)
        .agg(
            F.count_if(x > 0).alias("discounted_days"),
            F.when(
                discount_varies, F.sum(x * x) - F.sum(x) * F.sum(x) / HISTORY_DAYS
            ).alias("variation"),
            F.when(
                discount_varies, F.sum(x * y) - F.sum(x) * F.sum(y) / HISTORY_DAYS
            ).alias("covariation"),
        )
    )
    return (
        tables["product_price"]
        .join(moments, LISTING_KEY, "left")
        .join(tables["product"].select("sku", "catalogue_num").dropna(), "sku")
        .groupBy("catalogue_num")
        .agg(
            F.count("*").alias("listings"),
            total("discounted_days").alias("discounted_days"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        )
    )


def fit_demand_curves(
    listing_days: DataFrame, product: DataFrame, day_count: int
) -> DataFrame:
    """Fit `units per day = level * exp(response * discount)` to `day_count` days of Poisson counts.

    Each listing has its own `level` and shares its category's `response`. With the levels profiled out, the
    log-likelihood of every response on a grid is a sum over listings, so one pass replaces an iterative solver.
    Categories with little data are shrunk toward the pooled response. `response_clipped` flags an estimate
    on the grid boundary: discounts produced either no uplift or more than any candidate response predicts.
    """
    discount = F.col("discount")
    units = F.col("units")
    exposure = F.col("exposure")
    # Exposure in full-price-equivalent days for each candidate response.
    exposures = [
        day_count + F.sum(F.expm1(discount * response)) for response in RESPONSE_GRID
    ]
    listings = materialize(
        listing_days.groupBy(LISTING_KEY)
        .agg(
            F.sum(units).alias("units"),
            F.sum(units * discount).alias("discounted_units"),
            F.array(*exposures).alias("exposures"),
        )
        .join(product.select("sku", "catalogue_num"), "sku", "left")
        .fillna("", ["catalogue_num"])
    )
    response = F.lit(list(RESPONSE_GRID))[F.col("point")]
    # One row per category and grid point.
    log_likelihoods = (
        listings.select("*", F.posexplode("exposures").alias("point", "exposure"))
        .groupBy("catalogue_num", "point")
        .agg(
            F.sum(response * F.col("discounted_units") - units * F.log(exposure)).alias(
                "fit"
            )
        )
        .withColumn("overall_fit", F.sum("fit").over(Window.partitionBy("point")))
    )
    pooled_response = F.max_by(response, F.struct("overall_fit", -response)).over(
        Window.partitionBy("catalogue_num")
    )
    best_grid_points = (
        log_likelihoods.withColumn(
            "belief",
            F.col("fit")
            - ((response - pooled_response) / RESPONSE_PRIOR_SCALE) ** 2 / 2,
        )
        .groupBy("catalogue_num")
        .agg(F.max_by("point", F.struct("belief", -response)).alias("point"))
    )
    level = F.greatest(units, F.lit(PRIOR_UNITS)) / F.col("exposures")[F.col("point")]
    fitted = join_lookup(listings, best_grid_points, ["catalogue_num"])
    is_clipped = response.isin(RESPONSE_GRID[0], RESPONSE_GRID[-1]).alias(
        "response_clipped"
    )
    return fitted.select(
        *LISTING_KEY, level.alias("level"), response.alias("response"), is_clipped
    )


def expected_rate(discount: Column) -> Column:
    """Return expected daily units on a fitted demand curve at a fractional `discount`. Null means full price."""
    return F.col("level") * F.exp(F.col("response") * or_zero(discount))
