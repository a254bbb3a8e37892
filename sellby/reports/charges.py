"""Audit of the prices customers paid against the prices expected from list prices and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.functions.dates import epoch_day
from sellby.functions.numeric import or_zero, total, round_to_bigint
from sellby.keys import LISTING_KEY
from sellby.operators.catalog import get_list_prices
from sellby.operators.demand import get_latest_versions, filter_purchases
from sellby.operators.intervals import flatten_periods_by_max
from sellby.operators.lookups import broadcast_if_small, join_lookup
from sellby.operators.rows import keep_positive
from sellby.sources.sinks import write_table
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import materialize, new_scratch_dir

FINDINGS_TABLE = "price_findings"
# The shelf price is one cent below the promotion price, and both are valid charges.
TOLERANCE_CENTS = 1

_GRAIN = ["org", "order_day", "outcome"]
_EVIDENCE_COLUMNS = [
    "line_id",
    "order_id",
    "sku",
    "ordered_at",
    "quantity",
    "unit_price",
    "base_price",
    "discount_pct",
    "paid_cents",
    "due_cents",
    "floor_price",
    "below_floor",
]


def attach_pricing_terms(
    lines: DataFrame,
    product_price: DataFrame,
    promotion: DataFrame,
    price_floors: DataFrame,
) -> DataFrame:
    """Return the latest version of each purchase with its applicable `base_price`, `discount_pct` and `floor_price`.

    Offers are flattened into disjoint intervals before the join, so overlapping offers never duplicate an order line.
    """
    order_epoch = F.unix_seconds("ordered_at")
    order_days = filter_purchases(lines).select(epoch_day(order_epoch).alias("day"))
    intervals = flatten_periods_by_max(
        promotion,
        ["price_id"],
        F.col("start_epoch"),
        F.col("end_epoch"),
        "discount_pct",
        order_days,
    )
    prices = keep_positive(get_list_prices(product_price), "base_price").select(
        *LISTING_KEY, "price_id", "base_price"
    )
    # Join lines to offers on the listing key to avoid skew: all unpriced lines would share a null price id.
    offers = join_lookup(intervals, prices, ["price_id"]).select(
        *(F.col(key).alias(f"offer_{key}") for key in LISTING_KEY),
        "day",
        "since",
        "until",
        "discount_pct",
    )
    join_conditions = [F.col(key) == F.col(f"offer_{key}") for key in LISTING_KEY]
    join_conditions += [
        epoch_day(order_epoch) == F.col("day"),
        F.col("since") <= order_epoch,
        order_epoch < F.col("until"),
    ]
    highest_floors = broadcast_if_small(
        price_floors.groupBy("sku").agg(F.max("floor_price").alias("floor_price"))
    )
    return (
        join_lookup(
            filter_purchases(get_latest_versions(lines)), prices, LISTING_KEY, "left"
        )
        .join(offers, join_conditions, "left")
        .transform(join_lookup, highest_floors, ["sku"], "left")
        .select(
            *lines.columns,
            "base_price",
            or_zero("discount_pct").alias("discount_pct"),
            "floor_price",
        )
    )


def classify_charges(
    lines: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Add the paid and expected unit prices in cents, the `outcome` of comparing them, and a `below_floor` flag."""
    paid_cents = round_to_bigint(F.col("unit_price") * 100)
    due_cents = round_to_bigint(F.col("base_price") * (100 - F.col("discount_pct")))
    outcome = (
        F.when(paid_cents.isNull() | due_cents.isNull(), "unpriced")
        .when(paid_cents > due_cents + tolerance_cents, "overcharged")
        .when(paid_cents < due_cents - tolerance_cents, "undercharged")
        .when(F.col("discount_pct") > 0, "on_offer")
        .otherwise("regular")
    )
    below_floor = F.coalesce(F.col("unit_price") < F.col("floor_price"), F.lit(False))
    return lines.withColumns(
        {
            "paid_cents": paid_cents,
            "due_cents": due_cents,
            "outcome": outcome,
            "below_floor": below_floor,
        }
    )


def charged_price_audit(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    tolerance_cents: int = TOLERANCE_CENTS,
) -> DataFrame:
    """Audit charged prices for missed markdowns, unexplained discounts and price floor violations.

    Each paid line with a quantity is counted once, using its latest version. The expected price is the list price less
    the highest discount active at order time, ignoring offer limits. Returns one row per org, order day and `outcome`:
    'unpriced' if the paid or list price is missing, 'overcharged' or 'undercharged' if outside the tolerance, otherwise
    'on_offer' or 'regular'. `gap_cents` is the amount paid minus the amount expected.

    Overwrites `price_findings` with every overcharged, undercharged or below-floor line.
    """
    sources = Tables.of(spark, data).open(
        "order_line", "product_price", "promotion", "price_floors"
    )
    is_finding = F.col("outcome").isin("overcharged", "undercharged") | F.col(
        "below_floor"
    )
    measures = {
        "lines": F.count("*"),
        "units": F.sum("quantity"),
        "gap_cents": F.sum(
            F.col("quantity") * (F.col("paid_cents") - F.col("due_cents"))
        ),
        "below_floor_units": total("quantity", where=F.col("below_floor")),
    }
    # Compute both outputs in one pass: each finding keeps its own row, while all other lines are aggregated.
    subtotals = materialize(
        classify_charges(attach_pricing_terms(*sources), tolerance_cents)
        .groupBy(
            *_GRAIN, F.when(is_finding, F.struct(*_EVIDENCE_COLUMNS)).alias("finding")
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    findings = subtotals.dropna(subset="finding").select(*_GRAIN, "finding.*")
    write_table(findings, out_dir or new_scratch_dir(spark, "charges"), FINDINGS_TABLE)
    return subtotals.groupBy(_GRAIN).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
