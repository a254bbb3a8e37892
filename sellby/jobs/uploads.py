"""Promotion-calendar job that builds each region's price and flash-deal uploads from a clearance result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sellby.clock import SNAPSHOT_CLOCK, RunClock
from sellby.jobs.clearance import read_result, recommend
from sellby.jobs.run import Run
from sellby.operators import offers
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.csv_files import read_csv
from sellby.sources.sinks import write_regional_csv
from sellby.sources.tables import Inputs
from sellby.workspace import run_in_parallel

PRICES = "prices"
FLASH_DEALS = "flash_deals"


def write_regional_prices(run: Run, recommendations: DataFrame) -> DataFrame:
    """Write the run date's offers for all time slots as one special-price upload per region."""
    rules = run.policy.offers
    calendar = offers.promotion_calendar(
        recommendations, run.as_of.run_date, rules
    ).drop("slot")
    return write_regional_csv(
        offers.fan_out_to_regions(calendar, rules.regions),
        run.out_dir,
        PRICES,
        rules.regions,
    )


def read_regional_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the special-price uploads in `out_dir`, including the `region` partition column."""
    return read_csv(spark, f"{out_dir}/{PRICES}", offers.CLEARANCE_UPLOAD_SCHEMA)


def write_regional_flash_deals(run: Run, recommendations: DataFrame) -> DataFrame:
    """Write the run date's flash deals as one upload per region."""
    rules = run.policy.offers
    deals = offers.flash_deal_rows(recommendations, run.as_of.run_date, rules)
    regional_deals = offers.fan_out_to_regions(deals, rules.regions).drop(
        "sales_org_id"
    )
    return write_regional_csv(regional_deals, run.out_dir, FLASH_DEALS, rules.regions)


def run_uploads(run: Run, recommendations: DataFrame) -> list[DataFrame]:
    """Write the special-price and flash-deal uploads for all regions."""
    writers = (write_regional_prices, write_regional_flash_deals)
    return run_in_parallel(
        run.spark, *(partial(write, run, recommendations) for write in writers)
    )


def promotion_calendar_job(
    spark: SparkSession,
    data: Inputs,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
    result_dir: str | None = None,
) -> DataFrame:
    """Expand clearance recommendations into timed, quantity-limited offers for the run date.

    If `result_dir` is set, the job reads the clearance result saved there instead of the source tables.
    """
    if result_dir:
        recommendations = read_result(spark, result_dir)
    else:
        recommendations = recommend(Run.of(spark, data, None, as_of, policy))
    return offers.promotion_calendar(recommendations, as_of.run_date, policy.offers)


def regional_price_export(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the run date's markdowns and write only the regional special-price uploads.

    Returns the offers read back from `prices/region=<name>`. Orgs that map to no region are not exported.
    """
    run = Run.of(spark, data, out_dir, as_of, policy)
    return write_regional_prices(run, recommend(run))


def regional_flash_deal_export(
    spark: SparkSession,
    data: Inputs,
    out_dir: str | None = None,
    as_of: RunClock = SNAPSHOT_CLOCK,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the run date's markdowns and write only the regional flash-deal uploads.

    Returns the deals read back from `flash_deals/region=<name>`, one row per recommendation and region of its org.
    """
    run = Run.of(spark, data, out_dir, as_of, policy)
    return write_regional_flash_deals(run, recommend(run))
