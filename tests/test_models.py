"""Tests for the models against brute-force results, synthetic data with known effects and holdout days."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellby import Tables, models
from sellby.clock import SNAPSHOT_CLOCK
from sellby.definitions import render_definition_sql
from sellby.models.cannibalisation import (
    POST_MARKDOWN_DAYS,
    estimate_cannibalisation,
    add_exposure_features,
)
from sellby.models.forecast import train_demand_model
from sellby.models.markdown_plan import (
    choose_schedules,
    expand_daily_schedule,
    build_listing_queues,
)
from sellby.models.response import fit_demand_curves
from sellby.models.stockout_risk import FEATURES, add_risk_features
from sellby.policy import DEFAULT_POLICY, FRI
from tests.shop import make_shop_tables
from tests.support import assert_same_rows, make_df, run_sql, sample_dir, values

FIRST, LAST = SNAPSHOT_CLOCK.history()
DAYS = [FIRST + timedelta(days=offset) for offset in range(35)]
SCALES = ["sf0.001", "sf0.01"]


def run_definition_sql(data_dir, name):
    return run_sql(data_dir, render_definition_sql(name)).to_pandas()


def test_demand_levels_match_ten_iteration_pandas_reference(spark, messy_dir):
    states_pdf = run_definition_sql(messy_dir, "daily_states").rename(
        columns={"sales_day": "order_day"}
    )
    in_stock_pdf = states_pdf[
        ~states_pdf.sold_out & states_pdf.order_day.between(FIRST, LAST)
    ]
    in_stock_pdf = in_stock_pdf.merge(
        run_definition_sql(messy_dir, "paid_daily_units"), how="left"
    ).fillna({"purchased_units": 0})

    def compute_ratio(keys, denominator_col):
        sums_pdf = in_stock_pdf.groupby(keys)[
            ["purchased_units", denominator_col]
        ].transform("sum")
        return (sums_pdf.purchased_units / sums_pdf[denominator_col]).where(
            sums_pdf[denominator_col] != 0, 0
        )

    in_stock_pdf["factor"] = 1.0
    for _ in range(10):
        in_stock_pdf["level"] = compute_ratio(["sku", "org"], "factor")
        in_stock_pdf["factor"] = compute_ratio(["org", "order_day"], "level")
    expected_pdf = in_stock_pdf.groupby(["sku", "org"]).agg(
        {"factor": "size", "purchased_units": "sum", "level": "first"}
    )
    actual = values(models.stockout_adjusted_demand(spark, messy_dir))
    np.testing.assert_allclose(actual, expected_pdf.reset_index().to_numpy(), rtol=1e-9)


def test_demand_curves_recover_known_discount_responses(spark):
    rng = np.random.default_rng(1)
    true_responses, rows = {"a": 1.0, "b": 3.0}, []
    categories = [(sku, "ab"[sku % 2]) for sku in range(80)]
    for (sku, category), day in product(categories, DAYS):
        # Slow sellers are discounted more often, which would bias a fit pooled across listings.
        discount = rng.choice([0.2, 0.4]) if rng.random() < 0.6 - sku / 160 else 0.0
        units = rng.poisson((1 + sku / 4) * np.exp(true_responses[category] * discount))
        rows += [(sku, 1, day, units, discount)] if units or discount else []
    rows.append((99, 1, LAST, 35, 0))
    daily_sales_df = make_df(
        spark, "sku long, org long, order_day date, units long, discount double", rows
    )
    curves_df = fit_demand_curves(
        daily_sales_df, make_df(spark, "sku long, catalogue_num string", categories), 35
    )
    *categorised_curves, uncategorised_curve = values(
        curves_df, "sku", "level", "response"
    )
    assert [response for *_, response in categorised_curves] == [
        true_responses[category] for _, category in categories
    ]
    assert np.mean(
        [level / (1 + sku / 4) for sku, level, _ in categorised_curves]
    ) == pytest.approx(1, abs=0.03)
    assert uncategorised_curve[1] == 1 and 1 < uncategorised_curve[2] < 3


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_previous_week_baseline_on_holdout(spark, tmp_path, scale):
    forecast_pdf = models.demand_forecast_model(
        spark, sample_dir(scale), str(tmp_path)
    ).toPandas()
    assert (forecast_pdf.predicted_units >= 0).all()
    abs_errors = (
        forecast_pdf[["predicted_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.predicted_units < abs_errors.baseline_units
    assert forecast_pdf.predicted_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.2
    )
    assert spark.read.parquet(str(tmp_path / "demand_model")).count() * 7 == len(
        forecast_pdf
    )


def test_forecast_scores_every_listing_with_training_sales(spark, messy_dir):
    daily_units = (
        run_definition_sql(messy_dir, "paid_daily_units")
        .set_index(["sku", "org", "order_day"])
        .purchased_units.to_dict()
    )
    training_listings = sorted(
        {
            (sku, org)
            for (sku, org, day), units in daily_units.items()
            if units and day < DAYS[-7]
        }
    )
    expected = [
        (
            *listing,
            day,
            daily_units.get((*listing, day), 0),
            daily_units.get((*listing, day - timedelta(days=7)), 0),
        )
        for listing, day in product(training_listings, DAYS[-7:])
    ]
    assert (
        values(models.demand_forecast_model(spark, messy_dir).drop("predicted_units"))
        == expected
    )


def test_future_orders_do_not_leak_into_forecast(spark, messy_dir):
    tables = Tables.from_folder(spark, messy_dir)
    last_training_day = DAYS[-8]
    training_tables = tables.replacing(
        order_line=tables["order_line"].where(
            F.col("order_day") <= F.lit(last_training_day)
        )
    )
    flattened_cols = [
        "sku",
        "org",
        "level",
        "response",
        F.posexplode_outer("weekday_factors"),
    ]
    assert_same_rows(
        *(
            train_demand_model(inputs, last_training_day).select(flattened_cols)
            for inputs in (tables, training_tables)
        )
    )


@pytest.mark.parametrize("scale", SCALES)
def test_stockout_risk_beats_base_rate_on_holdout(spark, scale):
    states_pdf = run_definition_sql(sample_dir(scale), "daily_states")
    base_rate = states_pdf[
        states_pdf.sales_day <= SNAPSHOT_CLOCK.day(-7)
    ].sold_out.mean()
    predictions_pdf = models.stockout_risk_model(spark, sample_dir(scale)).toPandas()
    holdout_pdf = states_pdf[
        states_pdf.sales_day.between(SNAPSHOT_CLOCK.day(-6), SNAPSHOT_CLOCK.day())
    ]
    assert (
        len(predictions_pdf)
        == len(holdout_pdf)
        == len(predictions_pdf.merge(holdout_pdf))
    )
    assert predictions_pdf.risk.between(0, 1).all()
    assert ((predictions_pdf.risk - predictions_pdf.sold_out) ** 2).mean() <= 0.9 * (
        (base_rate - predictions_pdf.sold_out) ** 2
    ).mean()


def test_stockout_risk_scores_every_holdout_row_even_without_product_or_history(
    spark, messy_dir
):
    states_pdf = run_definition_sql(messy_dir, "daily_states")
    holdout_pdf = states_pdf[
        states_pdf.sales_day.between(SNAPSHOT_CLOCK.day(-6), SNAPSHOT_CLOCK.day())
    ]
    predictions_pdf = models.stockout_risk_model(spark, messy_dir).toPandas()
    assert (
        len(predictions_pdf)
        == len(holdout_pdf)
        == len(predictions_pdf.merge(holdout_pdf))
    )
    assert predictions_pdf.risk.between(0, 1).all()


def test_risk_features_do_not_leak_current_or_future_days(spark):
    rows = [
        (sku, 1, day, i % 3 == 0 if i < 20 else sku == 1)
        for sku in (1, 2)
        for i, day in enumerate(DAYS)
    ]
    features_df = add_risk_features(
        make_df(spark, "sku long, org long, sales_day date, sold_out boolean", rows)
    )
    first_row, second_row = values(
        features_df.where(F.col("sales_day") == F.lit(DAYS[20])), *FEATURES
    )
    assert first_row == second_row


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_clusters_fit_better_than_grouping_by_peak_day(spark, messy_dir, tables):
    data_dir = messy_dir if tables == "messy" else sample_dir("sf0.01")
    sales_pdf = run_definition_sql(data_dir, "paid_daily_units")
    sales_pdf = sales_pdf[sales_pdf.order_day.between(FIRST, LAST)]
    weekdays = sales_pdf.order_day.map(lambda day: day.weekday())
    units_pdf = (
        sales_pdf.groupby(["sku", weekdays]).purchased_units.sum().unstack(fill_value=0)
    )
    units_pdf = units_pdf[units_pdf.sum(axis=1) >= 50]
    profiles_pdf = units_pdf.div(units_pdf.sum(axis=1), axis=0)

    def compute_squared_distances(labels):
        return (
            (profiles_pdf - profiles_pdf.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    clusters_pdf = (
        models.demand_pattern_clusters(spark, data_dir)
        .toPandas()
        .set_index("sku")
        .sort_index()
    )
    assert clusters_pdf.units.to_dict() == units_pdf.sum(axis=1).to_dict()
    assert clusters_pdf.peak_weekday.to_dict() == units_pdf.idxmax(axis=1).to_dict()
    assert set(clusters_pdf.cluster) <= {0, 1, 2, 3}
    np.testing.assert_allclose(
        clusters_pdf.distance,
        compute_squared_distances(clusters_pdf.cluster),
        atol=1e-12,
    )
    assert (
        clusters_pdf.distance.sum()
        < compute_squared_distances(
            clusters_pdf.peak_weekday.map([0, 0, 1, 1, 2, 3, 3].__getitem__)
        ).sum()
    )


def compute_plans(spark, listings, level=2.0):
    """Return daily markdown plans for (batches, response, floor price) listings, where each batch is (days, units)."""
    batches_df = make_df(
        spark,
        "sku long, selling_days long, qty_to_clear long, response double, floor_price double",
        [
            (sku, *batch, *pricing_params)
            for sku, (batches, *pricing_params) in enumerate(listings)
            for batch in batches
        ],
    )
    constant_cols = {
        "warehouse_id": 1,
        "org": 1,
        "base_price": 10.0,
        "level": level,
        "response_clipped": False,
    }
    batches_df = batches_df.select(
        "*", *(F.lit(value).alias(name) for name, value in constant_cols.items())
    )
    batches_df = batches_df.withColumn("expire_epoch", F.col("selling_days"))
    queues_df = build_listing_queues(
        batches_df, "level", "response", "response_clipped"
    )
    return expand_daily_schedule(
        batches_df, choose_schedules(queues_df, DEFAULT_POLICY.clearance), FIRST
    ).toPandas()


def test_markdown_plan_revenue_matches_brute_force_optimum(spark):
    single_batch_cases = [[batch] for batch in product((1, 4), (3, 11, 30, 500))]
    two_batch_cases = [
        [(days, first_qty), (4, second_qty)]
        for days, first_qty, second_qty in product((1, 3), (3, 14, 200), (2, 9, 40))
    ]
    three_batch_cases = [
        list(zip((1, 2, 4), units)) for units in product((2, 12), (3, 25), (5, 60))
    ]
    cases = list(
        product(
            single_batch_cases + two_batch_cases + three_batch_cases,
            (0.0, 0.75, 2.0, 6.0),
            (0.0, 7.2, 11.0),
        )
    )
    plans_pdf = compute_plans(spark, cases)

    def simulate_revenues(schedules, batches, response):
        remaining_units = {
            days: np.full(len(schedules), float(units)) for days, units in batches
        }
        revenues = 0
        for day, discounts in enumerate(np.transpose(schedules)):
            demand = 2 * np.exp(response * discounts / 100)
            for days in (days for days in remaining_units if days > day):
                sold = np.minimum(remaining_units[days], demand)
                remaining_units[days], demand, revenues = (
                    remaining_units[days] - sold,
                    demand - sold,
                    revenues + sold * (10 - discounts / 10),
                )
        return revenues

    for (batches, response, floor_price), (_, plan_pdf) in zip(
        cases, plans_pdf.groupby("sku"), strict=True
    ):
        allowed_discounts = [
            discount
            for discount in range(0, 80, 5)
            if discount == 0 or 10 - discount / 10 >= floor_price
        ]
        horizon_days = batches[-1][0]
        max_revenue = simulate_revenues(
            np.stack(np.meshgrid(*[allowed_discounts] * horizon_days), -1).reshape(
                -1, horizon_days
            ),
            batches,
            response,
        ).max()
        schedule = (
            plan_pdf[["plan_date", "discount"]]
            .drop_duplicates()
            .sort_values("plan_date")
            .discount.tolist()
        )
        assert len(schedule) == horizon_days and set(schedule) <= set(allowed_discounts)
        assert plan_pdf.expected_revenue.sum() == pytest.approx(
            simulate_revenues([schedule], batches, response)[0]
        )
        assert plan_pdf.expected_revenue.sum() == pytest.approx(
            max_revenue, rel=0.01
        ), (batches, response, floor_price, schedule)


def test_demand_shifts_to_next_batch_after_cutoff(spark):
    plan_pdf = compute_plans(spark, [([(1, 100), (20, 100)], 2.0, 0.0)], level=10.0)
    next_batch_pdf = plan_pdf[plan_pdf.expire_epoch == 20].sort_values("plan_date")
    assert next_batch_pdf.discount.tolist() == [50] + [0] * 19
    assert (
        next_batch_pdf.expected_revenue.sum(),
        next_batch_pdf.units_left.iloc[-1],
    ) == (1_000, 0)


def test_models_include_old_orders_unless_history_days_is_set(spark):
    past_clock = SNAPSHOT_CLOCK.shifted(-120)
    listing_snapshot = {
        "day": SNAPSHOT_CLOCK.day(),
        "created_at": past_clock.shifted(-1).instant,
    }
    tables = make_shop_tables(
        spark,
        order_line=[{"order_day": past_clock.day(), "quantity": 240}],
        listing_history=[listing_snapshot],
    )
    for history_days, level in ((None, 2), (30, 0)):
        assert values(train_demand_model(tables, LAST, history_days), "level") == [
            (level,)
        ]
        assert models.markdown_cannibalisation(
            spark, tables, history_days=history_days
        ).isEmpty() == (not level)
    plan_df = models.optimal_markdown_plan(spark, tables)
    assert set(values(plan_df, "expected_units", "response_clipped")) == {(2, True)}


def test_plan_covers_every_day_of_eligible_batches_and_respects_floor_price(
    spark, messy_dir
):
    eligible_pdf = run_sql(
        messy_dir,
        f"""
        SELECT DISTINCT sku, warehouse_id, expire_epoch, days_to_ship, coalesce(floor_price, 0) AS floor_price
        FROM ({render_definition_sql("clearance_candidates")}) JOIN product USING (sku)
        WHERE exempt_from IS DISTINCT FROM 'clearance' AND (category_num = 17 AND price_code = 'Turf') IS NOT TRUE
        """,
    ).to_pandas()
    plan_pdf = (
        models.optimal_markdown_plan(spark, messy_dir)
        .toPandas()
        .merge(eligible_pdf, how="left")
    )
    assert len(plan_pdf) == (eligible_pdf.days_to_ship + 1).sum()
    assert (
        (plan_pdf.promo_price >= plan_pdf.floor_price) | (plan_pdf.discount == 0)
    ).all()
    assert (
        plan_pdf.discount.isin(range(0, 80, 5)).all()
        and (plan_pdf.units_left >= 0).all()
    )
    assert (
        plan_pdf.groupby(["sku", "org", "plan_date"]).promo_price.nunique() == 1
    ).all()


def test_gain_sums_daily_plans_and_fixed_prices_never_earn_more(spark, messy_dir):
    gain_pdf = (
        models.markdown_plan_gain(spark, messy_dir)
        .toPandas()
        .set_index(["strategy", "org"])
        .sort_index()
    )
    plan_pdf = models.optimal_markdown_plan(spark, messy_dir).toPandas()
    measures = ["expected_units", "expected_revenue"]
    np.testing.assert_allclose(
        gain_pdf.loc["planned"][measures], plan_pdf.groupby("org")[measures].sum()
    )
    for baseline in ("full_price", "todays_markdown"):
        assert (
            gain_pdf.loc[baseline].expected_revenue
            <= gain_pdf.loc["planned"].expected_revenue * (1 + 1e-9)
        ).all()


@pytest.mark.parametrize(("floor", "price"), [(None, 7.5), (8.4, 8.5)])
def test_markdown_without_uplift_only_reduces_revenue(spark, floor, price):
    tables = make_shop_tables(
        spark,
        product=[{"floor_price": floor}],
        order_line=[{"quantity": 70, "order_day": FIRST}],
    )
    actual = values(
        models.markdown_plan_gain(spark, tables),
        "strategy",
        "expected_waste",
        "expected_revenue",
    )
    assert actual == [
        ("full_price", 78, 220),
        ("planned", 78, 220),
        ("todays_markdown", 78, 22 * price),
    ]


def test_cannibalisation_recovers_known_effects(spark):
    rng = np.random.default_rng(2)
    true_effects = {
        "rivals": (-0.4, -0.2),
        **{f"calm{i}": (0.0, 0.0) for i in range(9)},
    }
    sales, offers, products = [], [], set()
    for (category_idx, (category, (peer_effect, after_effect))), org in product(
        enumerate(true_effects.items()), range(6)
    ):
        markdown_mask = rng.random((4, len(DAYS))) < 0.15
        for sku_idx, (day_idx, day) in product(range(4), enumerate(DAYS)):
            sku = category_idx * 4 + sku_idx
            is_post_markdown = markdown_mask[
                sku_idx, max(day_idx - POST_MARKDOWN_DAYS, 0) : day_idx
            ].any()
            lift = (
                2
                if markdown_mask[sku_idx, day_idx]
                else 1
                + peer_effect * markdown_mask[:, day_idx].sum() / 3
                + after_effect * is_post_markdown
            )
            sales.append(
                (
                    sku,
                    org,
                    day,
                    rng.poisson((20 + 10 * sku_idx) * (1 + day.weekday() / 10) * lift),
                )
            )
            offers += [(sku, org, day)] if markdown_mask[sku_idx, day_idx] else []
            products.add((sku, category))
    features_df = add_exposure_features(
        make_df(spark, "sku long, org long, order_day date, units long", sales),
        make_df(spark, "sku long, org long, order_day date", offers),
        make_df(spark, "sku long, catalogue_num string", sorted(products)),
    )
    estimates = {
        row.catalogue_num: row
        for row in estimate_cannibalisation(features_df).collect()
    }
    for category, effects in true_effects.items():
        assert (
            estimates[category].peer_effect,
            estimates[category].after_effect,
        ) == pytest.approx(effects, abs=0.1)
    rivals_estimate = estimates["rivals"]
    assert (
        rivals_estimate.units_from_peers > 0
        and rivals_estimate.units_from_later_days > 0
    )
    assert 0 < rivals_estimate.net_units < rivals_estimate.extra_units


def test_cannibalisation_is_not_confounded_by_weekday_seasonality(spark):
    rng = np.random.default_rng(3)
    sales, offers = [], []
    for org, day in product(range(6), DAYS):
        is_friday = day.weekday() == FRI
        sales += [
            (0, org, day, 50 if is_friday else 100),
            (1, org, day, 10),
            (2, org, day, 10_000),
        ]
        offers += [(1, org, day)] if rng.random() < (0.7 if is_friday else 0.1) else []
    features_df = add_exposure_features(
        make_df(spark, "sku long, org long, order_day date, units long", sales),
        make_df(spark, "sku long, org long, order_day date", offers),
        make_df(
            spark,
            "sku long, catalogue_num string",
            [(0, "rivals"), (1, "rivals"), (2, "other")],
        ),
    )
    rivals_estimate = (
        estimate_cannibalisation(features_df).where("catalogue_num = 'rivals'").first()
    )
    assert (rivals_estimate.listings, rivals_estimate.markdown_days) == (
        12,
        len(offers),
    )
    assert rivals_estimate.peer_effect == pytest.approx(0, abs=0.01)
