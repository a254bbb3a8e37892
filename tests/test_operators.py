"""Tests for the operators that avoid data skew and pairwise joins, checked against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, combinations, permutations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_DAY
from sellby.operators.days import aggregate_daily
from sellby.operators.intervals import (
    join_as_of,
    range_join,
    find_overlapping_pairs,
    sum_over_periods,
)
from sellby.operators.lookups import join_lookup
from sellby.operators.rows import repeat_rows
from sellby.operators.running import (
    SlicedWindow,
    add_preceding_max,
    find_skewed_keys,
    rank_in_large_groups,
    add_running_totals,
)
from sellby.reports.baskets import find_top_partners
from sellby.reports.promotions import add_offer_sales
from sellby.reports.stockouts import compute_trailing_rates
from sellby.reports.waste import allocate_bookings, match_transfers, project_waste
from sellby.streaming.flash_deals import find_sellouts
from tests.support import make_df, values

keyed_values = st.lists(
    st.tuples(st.integers(0, 1), st.none() | st.integers(-9, 9)),
    min_size=12,
    max_size=40,
)
lengths = st.sampled_from(
    [-5, 0, 1, 7, 600, SECONDS_PER_DAY, 400 * SECONDS_PER_DAY, 2**62]
)
periods = st.lists(
    st.tuples(st.integers(0, 1), st.integers(-700, 700), lengths),
    min_size=8,
    max_size=30,
)


@pytest.mark.parametrize("sliced", [True, False])
@given(keyed_values)
def test_running_aggregates_match_sequential_scan(spread_spark, sliced, pairs):
    rows = [(idx, key, value) for idx, (key, value) in enumerate(pairs)]
    window = SlicedWindow(
        ["key"], ["place"], F.floor(F.col("place") / 5) if sliced else None
    )
    df = add_running_totals(
        make_df(spread_spark, "place int, key int, value int", rows),
        window,
        total=F.col("value"),
    )
    expected = []
    for idx, key, value in rows:
        preceding_values = [
            other_value
            for _, other_key, other_value in rows[:idx]
            if other_key == key and other_value is not None
        ]
        expected.append(
            (
                idx,
                sum(preceding_values) + (value or 0),
                max(preceding_values, default=None),
            )
        )
    assert (
        values(
            add_preceding_max(df, window, peak=F.col("value")), "place", "total", "peak"
        )
        == expected
    )


def test_running_total_of_single_group_is_split_across_tasks(spread_spark):
    single_group_df = (
        spread_spark.range(30_000)
        .withColumn("key", F.floor(F.col("id") / 1e9))
        .repartition("key")
    )
    totals_df = add_running_totals(
        single_group_df,
        SlicedWindow(["key"], ["id"], F.floor(F.col("id") / 100)),
        rank=F.lit(1),
    )
    assert totals_df.filter(F.col("rank") != F.col("id") + 1).isEmpty()
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("rank") > 0)
    )
    assert max(count for _, count in values(partition_counts_df)) < 15_000


def test_only_keys_over_ten_thousand_rows_are_skewed(spark):
    def make_keyed_df(rows_per_key):
        return spark.range(30_000).withColumn(
            "key", F.floor(F.col("id") / rows_per_key)
        )

    assert find_skewed_keys(make_keyed_df(10_000), ["key"]).isEmpty()
    assert not find_skewed_keys(make_keyed_df(10_001), ["key"]).isEmpty()


@given(
    st.lists(
        st.tuples(
            st.integers(-15, 15),
            st.none() | st.integers(-9, 9),
            st.none() | st.booleans(),
        )
    )
)
def test_aggregate_daily_matches_group_by_day(spread_spark, event_specs):
    rows = [
        (i % 2, date(1970, 1, 1) + timedelta(days=offset), *measures)
        for i, (offset, *measures) in enumerate(event_specs * 3)
    ]
    events_df = make_df(
        spread_spark, "key int, day date, units long, closed boolean", rows
    )
    expected_df = (
        events_df.groupBy("key", "day")
        .agg(F.sum("units"), F.bool_and("closed"))
        .dropna(thresh=3)
    )
    assert values(
        aggregate_daily(events_df, ["key"], "day", units=F.sum, closed=F.bool_and)
    ) == values(expected_df)


@given(
    st.dictionaries(st.integers(0, 25), st.integers(-9, 9), min_size=5),
    st.sampled_from([1, 3, 7]),
)
def test_trailing_rates_match_brute_force_lookback(
    spread_spark, units_by_day, lookback_days
):
    dates = [date(2022, 7, 1) + timedelta(days=offset) for offset in range(40)]
    windows = [
        [
            units
            for day, units in units_by_day.items()
            if 0 < run_day - day <= lookback_days
        ]
        for run_day in range(len(dates))
    ]
    rows = [(1, 1, dates[day], units) for day, units in units_by_day.items()]
    sales_df = make_df(
        spread_spark, "sku int, org int, order_day date, units int", rows
    )
    expected = [
        (run_date, len(window), sum(window))
        for run_date, window in zip(dates, windows)
        if window
    ]
    assert (
        values(
            compute_trailing_rates(sales_df, lookback_days),
            "run_date",
            "sales_days",
            "units",
        )
        == expected
    )


@given(keyed_values)
def test_ranks_in_large_groups_match_in_memory_sort(spread_spark, pairs):
    rows = sorted((key, idx, weight) for idx, (key, weight) in enumerate(pairs))
    expected = []
    for position, (key, idx, _) in enumerate(rows, 1):
        prefix_weights = [
            weight or 0 for other_key, _, weight in rows[:position] if other_key == key
        ]
        group_total = sum(
            weight or 0 for other_key, _, weight in rows if other_key == key
        )
        expected.append(
            (position, idx, len(prefix_weights), sum(prefix_weights), group_total)
        )
    df = make_df(spread_spark, "key int, place int, weight int", rows)
    ranked_df = rank_in_large_groups(df, "key", ["place"], "weight")
    assert (
        values(
            ranked_df,
            "position",
            "place",
            "group_position",
            "cumulative",
            "group_total",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spread_spark, how):
    left_df = make_df(
        spread_spark,
        "sku int, place string",
        [(1, "a"), (1, "a"), (1, None), (1, ""), (2, "a"), (None, "a")],
    )
    lookup_rows = [(1, "a", 5), (1, "a", 6), (1, None, 7), (0, "a", 8), (None, "a", 9)]
    lookup_df = make_df(spread_spark, "sku int, place string, units int", lookup_rows)
    join_keys = ["sku", "place"]
    assert values(join_lookup(left_df, lookup_df, join_keys, how)) == values(
        left_df.join(lookup_df, join_keys, how)
    )


def test_repeat_rows_expands_counts_into_rows(spark):
    counts_df = make_df(
        spark, "name string, copies long", [("a", 1), ("b", 3), ("c", 7)]
    )
    assert Counter(values(repeat_rows(counts_df, "copies", per_task=3))) == {
        ("a",): 1,
        ("b",): 3,
        ("c",): 7,
    }


@given(periods)
def test_range_join_matches_events_to_each_active_period_once(
    spread_spark, period_specs
):
    rows = [
        (period_id, key, start, start + length)
        for period_id, (key, start, length) in enumerate(period_specs)
    ]
    events = sorted(
        {
            (key, bound + offset)
            for _, key, *bounds in rows
            for bound in bounds
            for offset in (-1, 0)
        }
    )
    joined_df = range_join(
        make_df(spread_spark, "key int, at long", events),
        make_df(spread_spark, "number int, key int, start long, end long", rows),
        ["key"],
        *map(F.col, ("at", "start", "end")),
    )
    expected = [
        (period_id, ts)
        for period_id, key, start, end in rows
        for event_key, ts in events
        if event_key == key and start <= ts < end
    ]
    assert values(joined_df, "number", "at") == expected


@given(periods)
def test_sum_over_periods_matches_brute_force(spread_spark, period_specs):
    rows = [
        (period_id, key, start, start + length)
        for period_id, (key, start, length) in enumerate(period_specs)
    ]
    events = [
        (key, bound + offset, period_id - 3 or None)
        for period_id, key, *bounds in rows
        for bound in bounds
        for offset in (-1, 0)
    ]
    totals_df = sum_over_periods(
        make_df(spread_spark, "key int, at long, value int", events),
        make_df(spread_spark, "number int, key int, start long, end long", rows),
        ["key"],
        *map(F.col, ("at", "start", "end")),
        units=F.col("value"),
    )

    def sum_before(key, cutoff):
        return sum(
            value or 0
            for event_key, ts, value in events
            if event_key == key and ts < cutoff
        )

    expected = [
        (
            period_id,
            sum_before(key, start),
            sum_before(key, end) - sum_before(key, start),
        )
        for period_id, key, start, end in rows
        if start < end
    ]
    assert values(totals_df, "number", "units_before", "units") == expected


def generate_offers(rng, limits):
    """Generate random offers, mostly for SKU 1, including identical, unbounded, null-ended and zero-length periods."""
    offers = []
    for promotion_id in range(150):
        start = rng.randrange(0, 20_000, 500)
        end = rng.choice(
            [None, start, start + 500, start + 4_000, start + 9_000, 2**40]
        )
        offers.append(
            (
                promotion_id,
                rng.choice([1] * 20 + [2, 3]),
                1,
                start,
                end,
                rng.choice(limits),
            )
        )
    return offers


def generate_order_lines(spark, rng, quantities):
    """Generate random order lines at and near the offer boundaries. Some orders span multiple timestamps."""
    lines = []
    for order_id in range(200):
        timestamps = [
            rng.randrange(-500, 25_000, 500) + rng.choice([-0.5, 0, 0.5])
            for _ in range(1 + order_id % 2)
        ]
        lines += [
            (
                rng.randint(1, 2),
                1,
                order_id,
                rng.choice(timestamps),
                rng.choice(quantities),
            )
            for _ in range(4)
        ]
    rows = [
        (*keys, datetime.fromtimestamp(ts, UTC), quantity)
        for *keys, ts, quantity in lines
    ]
    return lines, make_df(
        spark,
        "sku long, org long, order_id long, ordered_at timestamp, quantity long",
        rows,
    )


def get_lines_in_offer(lines, sku, start, end):
    matching_lines = [
        (ts, order_id, units)
        for line_sku, _, order_id, ts, units in lines
        if line_sku == sku and start <= ts < (end or 0)
    ]
    return sorted(matching_lines, key=lambda line: line[0])


OFFER_SCHEMA = "promotion_id long, sku long, org long, start_epoch long, end_epoch long"


@pytest.mark.parametrize("crowd", [0, 20, 999])
def test_offer_sales_are_exact_for_any_skew_threshold(spread_spark, crowd):
    rng = random.Random(4)
    offers = generate_offers(rng, [None, -1, 0, 3, 7])
    lines, lines_df = generate_order_lines(spread_spark, rng, [None, -2, 0, 1, 2, 4])
    expected = []
    for promotion_id, sku, _, start, end, limit in offers:
        units_by_order = Counter()
        for _, order_id, units in get_lines_in_offer(lines, sku, start, end):
            units_by_order[order_id] += units or 0
        large_order_count = sum(
            limit is not None and units > limit for units in units_by_order.values()
        )
        expected.append(
            (
                promotion_id,
                len(units_by_order),
                units_by_order.total(),
                large_order_count,
            )
        )
    actual_df = add_offer_sales(
        make_df(spread_spark, f"{OFFER_SCHEMA}, max_order_quantity long", offers),
        lines_df,
        crowd,
    )
    assert (
        values(actual_df, "promotion_id", "orders", "units", "large_orders") == expected
    )


@pytest.mark.parametrize("crowd", [0, 20, 999])
def test_sellouts_are_exact_for_any_skew_threshold(spread_spark, crowd):
    rng = random.Random(5)
    deals = generate_offers(rng, [1, 12, 40, 300, 2**63 - 1])
    lines, lines_df = generate_order_lines(spread_spark, rng, [1, 1, 2, 9])
    expected = []
    for promotion_id, sku, _, start, end, limit in deals:
        deal_lines = get_lines_in_offer(lines, sku, start, end)
        running_totals = dict(
            zip(
                (ts for ts, *_ in deal_lines),
                accumulate(units for *_, units in deal_lines),
            )
        )
        if sold_out_times := [
            ts for ts, units in running_totals.items() if units >= limit
        ]:
            expected.append(
                (
                    promotion_id,
                    running_totals[sold_out_times[-1]],
                    sold_out_times[0],
                    running_totals[sold_out_times[-1]]
                    - running_totals[sold_out_times[0]],
                )
            )
    actual_df = find_sellouts(
        make_df(spread_spark, f"{OFFER_SCHEMA}, limit_quantity long", deals),
        lines_df,
        crowd,
    )
    assert expected
    assert (
        values(
            actual_df,
            "promotion_id",
            "units",
            F.col("sold_out_at").cast("double"),
            "units_after",
        )
        == expected
    )


@pytest.mark.parametrize("crowd", [1, 999])
@given(periods)
def test_overlapping_periods_are_found_once(spread_spark, crowd, period_specs):
    rows = [
        (period_id, key, start, start + length)
        for period_id, (key, start, length) in enumerate(period_specs)
    ]
    df = make_df(spread_spark, "number int, key int, start long, end long", rows)
    actual = values(
        find_overlapping_pairs(df, "key", "number", "start", "end", crowd),
        "earlier.number",
        "later.number",
    )
    expected = [
        [a[0], b[0]]
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    assert sorted(map(sorted, actual)) == expected


@given(
    st.sets(st.integers(-40, 80), max_size=8), st.sets(st.integers(0, 40), min_size=1)
)
def test_as_of_join_selects_latest_history_row(
    spread_spark, history_offsets, event_offsets
):
    def to_dates(offsets):
        return [date(2022, 7, 1) + timedelta(days=offset) for offset in sorted(offsets)]

    joined_df = join_as_of(
        make_df(
            spread_spark,
            "key int, day date",
            [(key, day) for key in (0, 1) for day in to_dates(event_offsets)],
        ),
        make_df(
            spread_spark,
            "key int, since date",
            [(1, day) for day in to_dates(history_offsets)],
        ),
        ["key"],
        "day",
        "since",
    )
    expected_matches = [
        (
            1,
            day,
            max(
                (
                    valid_from
                    for valid_from in to_dates(history_offsets)
                    if valid_from <= day
                ),
                default=None,
            ),
        )
        for day in to_dates(event_offsets)
    ]
    assert (
        values(joined_df)
        == [(0, day, None) for day in to_dates(event_offsets)] + expected_matches
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 20), st.integers(0, 20)), min_size=3, max_size=12
    ),
    st.integers(-5, 40),
)
def test_projected_waste_matches_per_batch_simulation(spread_spark, batches, booking):
    rows, expected = [], []
    unallocated = max(booking, 0)
    cumulative_demand = 0
    cumulative_sold = 0
    for idx, (quantity, additional_demand) in enumerate(batches):
        cumulative_demand += additional_demand
        booked = min(quantity, unallocated)
        sold = min(quantity - booked, cumulative_demand - cumulative_sold)
        unallocated = unallocated - booked
        cumulative_sold = cumulative_sold + sold
        rows.append(
            (1, 1, idx, idx * SECONDS_PER_DAY // 2, quantity, cumulative_demand)
        )
        expected.append((idx, booked, sold, quantity - booked - sold))
    df = make_df(
        spread_spark,
        "sku int, org int, warehouse_id int, cutoff_epoch long, quantity long, demand long",
        rows,
    )
    bookings_df = make_df(
        spread_spark, "sku int, org int, booking long", [(1, 1, booking)]
    )
    projected_df = project_waste(allocate_bookings(df, bookings_df))
    assert (
        values(
            projected_df, "warehouse_id", "booked_units", "sold_units", "waste_units"
        )
        == expected
    )


@given(st.lists(st.integers(-6, 6), min_size=4, max_size=10))
@example([3, 2, -3, -2])
def test_transfers_match_per_unit_allocation(spread_spark, balances):
    def repeat_orgs_per_unit(sign):
        sorted_balances = sorted(
            (-sign * balance, org) for org, balance in enumerate(balances)
        )
        return [org for amount, org in sorted_balances for _ in range(-amount)]

    rows = [
        (1, org, max(balance, 0), -balance if balance <= 0 else None)
        for org, balance in enumerate(balances)
    ]
    transfers_df = match_transfers(
        make_df(spread_spark, "sku int, org int, surplus long, need long", rows)
    )
    expected = sorted(
        (*orgs, count)
        for orgs, count in Counter(
            zip(repeat_orgs_per_unit(1), repeat_orgs_per_unit(-1))
        ).items()
    )
    assert values(transfers_df, "from_org", "to_org", "units") == expected


@pytest.mark.parametrize("share", [3, 999])
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=3, max_size=10),
    st.sampled_from([0, 3, 99]),
)
@example([{i % 5, i % 7, 14 - i % 3} for i in range(70)], 1)
def test_top_partners_are_exact_for_any_bulk_threshold(
    spark, monkeypatch, share, orders, bulk_threshold
):
    monkeypatch.setattr("sellby.reports.baskets.LINES_PER_SHARE", share)
    target_skus = range(0, 15, 2)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    expected = []
    for sku in target_skus:
        top_partners = sorted(
            (-count, partner)
            for (pair_sku, partner), count in pair_counts.items()
            if pair_sku == sku
        )[:3]
        expected += [
            (sku, rank, partner, -count)
            for rank, (count, partner) in enumerate(top_partners, 1)
        ]
    baskets_df = make_df(
        spark,
        "order_id long, sku long",
        [(order_id, sku) for order_id, order in enumerate(orders) for sku in order],
    )
    actual_df = find_top_partners(
        baskets_df,
        make_df(spark, "sku long", [(sku,) for sku in target_skus]),
        3,
        bulk_threshold,
    )
    assert (
        values(actual_df, "sku", "partner_rank", "partner_sku", "shared_orders")
        == expected
    )


def test_top_partners_avoid_pair_explosion_for_order_with_every_sku(spark):
    skus_df = spark.range(200_000).toDF("sku")
    baskets_df = skus_df.withColumn("order_id", F.floor(F.col("sku") / 1e9))
    actual_df = find_top_partners(baskets_df, skus_df, 3)
    assert values(actual_df.groupBy("partner_sku").count()) == [
        (0, 199_999),
        (1, 199_999),
        (2, 199_999),
        (3, 3),
    ]


def test_top_partners_avoid_pair_explosion_for_many_bulk_orders(spark):
    """Order n contains the SKUs below 50 * (n + 21), so a naive self-join would produce nine billion pairs."""
    sku_col = F.explode(F.sequence(F.lit(0), 50 * (F.col("order_id") + 21) - 1))
    baskets_df = spark.range(200).toDF("order_id").withColumn("sku", sku_col)
    actual_df = find_top_partners(baskets_df, spark.range(3, 11_000).toDF("sku"), 3)
    expected_shared_orders = F.least(F.lit(200), 220 - F.floor(F.col("sku") / 50))
    is_correct = (F.col("partner_sku") == F.col("partner_rank") - 1) & (
        F.col("shared_orders") == expected_shared_orders
    )
    assert values(actual_df.groupBy(is_correct).count()) == [(True, 3 * 10_997)]


def test_task_count_scales_with_sku_pair_count(spark):
    """Each order contains 500 of 1,000 SKUs, so a small input expands to about 250,000 pairs per order."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    pairs_in_millions = sc.defaultParallelism + 12
    lines_df = spark.range(pairs_in_millions * 2_000).selectExpr(
        "id DIV 500 AS order_id", "id % 1000 AS sku"
    )
    sc.setLocalProperty("spark.jobGroup.id", "partners")
    try:
        actual = values(
            find_top_partners(lines_df, spark.range(1_000).toDF("sku"), 3),
            "shared_orders",
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(2 * pairs_in_millions,)] * 3_000
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("partners")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= pairs_in_millions
    )
