"""Estimate how much of a markdown's uplift is cannibalised from similar products or pulled forward from later days.

On days when a listing is available at full price, its units are modelled as

    listing's weekday baseline x org's daily demand index x (1 + peer_effect * peers + after_effect * after)

where `peers` is the share of the category's other listings in the org that are marked down that day, and
`after` is 1 for a few days after the listing's own markdown. Both effects are estimated per category from the
variation within each listing and weekday, using least squares weighted for Poisson counts. Promotions cluster on
certain weekdays, so a single baseline per listing would confound their effect with a best seller's weekly
seasonality. Negative effects are lost sales. Promotions are not randomly assigned, so the effects are associations
and should be interpreted with their standard errors.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY, SNAPSHOT_CLOCK, RunClock, midnight_epoch
from sellby.functions.dates import local_date
from sellby.functions.numeric import or_zero, total
from sellby.keys import LISTING_KEY, LISTING_DAY_KEY
from sellby.operators.catalog import get_org_time_zones, attach_listing_keys
from sellby.operators.demand import get_history_range, filter_purchases
from sellby.plans.availability import get_observed_days
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import materialize

POST_MARKDOWN_DAYS = 3
ALL_CATEGORIES = "ALL"
# Added to the information matrix diagonal, so an effect with no supporting data is 0 with a standard error of 1.
RIDGE_PENALTY = 1.0

_CATEGORY_DAY_KEY = ["org", "order_day", "catalogue_num"]


def markdown_days(
    promotions: DataFrame, warehouse_dim: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the local dates from `start_date` to `end_date` on which a listing was discounted at any time."""
    min_epoch = F.lit(midnight_epoch(start_date) - SECONDS_PER_DAY)
    max_epoch = F.lit(midnight_epoch(end_date) + 2 * SECONDS_PER_DAY)

    def to_local_date(epoch: Column) -> Column:
        return local_date(
            F.timestamp_seconds(F.least(F.greatest(epoch, min_epoch), max_epoch)),
            F.col("time_zone"),
        )

    start_epoch = F.col("start_epoch")
    end_epoch = F.col("end_epoch")
    discounted_days = (
        promotions.filter((F.col("discount_pct") > 0) & (start_epoch < end_epoch))
        .join(get_org_time_zones(warehouse_dim), "org")
        .withColumn(
            "order_day",
            F.explode(
                F.sequence(to_local_date(start_epoch), to_local_date(end_epoch - 1))
            ),
        )
    )
    return discounted_days.filter(
        F.col("order_day").between(start_date, end_date)
    ).select(LISTING_DAY_KEY)


def add_exposure_features(
    available_days: DataFrame, discounted_days: DataFrame, product: DataFrame
) -> DataFrame:
    """Add `marked`, `after`, `peers` and `busyness` (the org's daily demand index) to each available listing day."""
    markdowns = discounted_days.distinct().withColumn("marked_on", F.col("order_day"))
    is_discounted, lag = F.col("marked"), F.col("lag")
    # Each window partition holds at most two rows per day.
    listing_window = Window.partitionBy(LISTING_KEY)
    baseline_units = F.avg(F.when(~is_discounted, F.col("units"))).over(listing_window)
    is_first_day = F.col("order_day") == F.min("order_day").over(listing_window)
    listing_days = materialize(
        available_days.select(*LISTING_DAY_KEY, "units")
        .unionByName(markdowns, allowMissingColumns=True)
        .join(product.select("sku", "catalogue_num").dropna(), "sku")
        .withColumn(
            "lag",
            F.datediff(
                "order_day",
                F.max("marked_on").over(listing_window.orderBy("order_day")),
            ),
        )
        .filter(F.col("marked_on").isNull())
        .withColumns(
            {
                "marked": lag.eqNullSafe(0),
                "after": or_zero(lag.between(1, POST_MARKDOWN_DAYS).cast("int")),
            }
        )
        .drop("marked_on", "lag")
        .withColumns({"usual_units": baseline_units, "is_first_day": is_first_day})
    )
    org_day_window = Window.partitionBy("org", "order_day")
    category_days = (
        listing_days.groupBy(_CATEGORY_DAY_KEY)
        .agg(
            or_zero(F.try_divide(F.count_if(is_discounted), F.count("*") - 1)).alias(
                "peers"
            ),
            total("units", where=~is_discounted).alias("sold"),
            total("usual_units", where=~is_discounted).alias("usually_sold"),
        )
        .withColumn(
            "busyness",
            (F.sum("sold").over(org_day_window) + 1)
            / (F.sum("usually_sold").over(org_day_window) + 1),
        )
    )
    return listing_days.join(
        category_days.drop("sold", "usually_sold"), _CATEGORY_DAY_KEY
    )


def estimate_cannibalisation(listing_days: DataFrame) -> DataFrame:
    """Estimate both effects, their standard errors, and the units gained and lost, per category and overall."""
    is_discounted = F.col("marked")
    weight = F.col("busyness")
    units = F.col("units")
    peers, after = F.col("peers"), F.col("after")

    def sum_at_full_price(value: Column) -> Column:
        return F.sum(F.when(~is_discounted, value))

    level = sum_at_full_price(units) / sum_at_full_price(weight)

    def compute_fisher_information(a: Column, b: Column) -> Column:
        centring_term = (
            sum_at_full_price(weight * a)
            * sum_at_full_price(weight * b)
            / sum_at_full_price(weight)
        )
        return level * (sum_at_full_price(weight * a * b) - centring_term)

    moments = {
        "listings": F.count_if("is_first_day"),
        "markdown_days": F.count_if(is_discounted),
        "gained": F.sum(F.when(is_discounted, units))
        - level * F.sum(F.when(is_discounted, weight)),
        "peer_base": level * sum_at_full_price(weight * peers),
        "after_base": level * sum_at_full_price(weight * after),
        "peer_units": sum_at_full_price(units * peers),
        "after_units": sum_at_full_price(units * after),
        "pp": compute_fisher_information(peers, peers),
        "pa": compute_fisher_information(peers, after),
        "aa": compute_fisher_information(after, after),
        # Pearson's chi-squared statistic and its degrees of freedom: multi-unit orders cause overdispersion.
        "pearson": F.try_divide(sum_at_full_price(units * units / weight), level)
        - sum_at_full_price(units),
        "freedom": F.when(level > 0, F.count_if(~is_discounted) - 1),
    }
    category_moments = (
        listing_days.groupBy(*LISTING_KEY, "catalogue_num", F.weekday("order_day"))
        .agg(*(moment.alias(name) for name, moment in moments.items()))
        .rollup("catalogue_num")
        .agg(*(total(name).alias(name) for name in moments))
        .fillna(ALL_CATEGORIES, ["catalogue_num"])
    )
    pp = F.col("pp") + RIDGE_PENALTY
    pa = F.col("pa")
    aa = F.col("aa") + RIDGE_PENALTY
    peer_score = F.col("peer_units") - F.col("peer_base")
    after_score = F.col("after_units") - F.col("after_base")
    determinant = pp * aa - pa * pa
    dispersion = F.greatest(F.try_divide("pearson", "freedom"), F.lit(1.0))
    peer_effect = (aa * peer_score - pa * after_score) / determinant
    after_effect = (pp * after_score - pa * peer_score) / determinant
    cannibalised_units = -peer_effect * F.col("peer_base")
    pulled_forward_units = -after_effect * F.col("after_base")
    return category_moments.select(
        "catalogue_num",
        "listings",
        "markdown_days",
        peer_effect.alias("peer_effect"),
        F.sqrt(dispersion * aa / determinant).alias("peer_effect_error"),
        after_effect.alias("after_effect"),
        F.sqrt(dispersion * pp / determinant).alias("after_effect_error"),
        F.col("gained").alias("extra_units"),
        cannibalised_units.alias("units_from_peers"),
        pulled_forward_units.alias("units_from_later_days"),
        (F.col("gained") - cannibalised_units - pulled_forward_units).alias(
            "net_units"
        ),
    )


def markdown_cannibalisation(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    history_days: int | None = None,
) -> DataFrame:
    """Estimate markdown uplift per category and how much of it was cannibalised or pulled forward.

    `net_units` is `extra_units` minus the units taken from the category's full-price listings and from the listing's
    own following days. The 'ALL' row pools all categories. Uses the full history, or only the latest
    `history_days` if given.
    """
    tables = Tables.of(spark, data)
    start_date, end_date = get_history_range(
        tables["order_line"], as_of.day(-1), history_days
    )
    listing_days = get_observed_days(
        tables,
        filter_purchases(tables["order_line"], start_date, end_date),
        start_date,
        end_date,
    )
    promotions = attach_listing_keys(*tables.open("promotion", "product_price"))
    discounted_days = markdown_days(
        promotions,
        tables["warehouse_dim"],
        start_date - timedelta(days=POST_MARKDOWN_DAYS),
        end_date,
    )
    return estimate_cannibalisation(
        add_exposure_features(
            listing_days.filter(~F.col("sold_out")), discounted_days, tables["product"]
        )
    )
