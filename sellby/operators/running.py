"""Distributed running aggregates for skewed data.

A standard window sorts each group in a single task. This module splits each group into ordered slices and
aggregates each slice independently. Only the first row of each slice is shuffled to a shared partition to
compute the carry-over from preceding slices. A window partition holds at most one slice, or one row per slice,
and the input is scanned once. This costs three shuffles, so callers that have ruled out skew can disable
slicing and use only one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sellby.functions.numeric import or_zero, total
from sellby.workspace import materialize

# Skew threshold. A single task can sort a group of up to this many rows in milliseconds.
LARGE_GROUP_ROWS = 10_000


@dataclass(frozen=True)
class SlicedWindow:
    """Window specification partitioned by `keys` and ordered by `order`.

    `slice_by` must be non-null and non-decreasing in the sort order, e.g. the day of a timestamp. If it is
    None, each group is sorted in a single task.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_by: Column | None


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys that need slicing. Reads only the key columns and pre-aggregates before the shuffle."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > LARGE_GROUP_ROWS)
        .select(*keys)
    )


def add_running_totals(
    df: DataFrame, spec: SlicedWindow, **values: Column
) -> DataFrame:
    """Add each value's cumulative sum, including the current row. Nulls are treated as 0."""
    return _add_running_aggregate(
        df, spec, values, F.sum, lambda *partials: reduce(add, map(or_zero, partials))
    )


def add_preceding_max(df: DataFrame, spec: SlicedWindow, **values: Column) -> DataFrame:
    """Add each value's maximum over the preceding rows; null for the first row of a group."""
    return _add_running_aggregate(
        df,
        spec,
        values,
        F.max,
        lambda carry, preceding, _: F.greatest(carry, preceding),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_running_aggregate(
    df: DataFrame,
    spec: SlicedWindow,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    if spec.slice_by is None:
        preceding_rows = _preceding_rows_frame(
            Window.partitionBy(*spec.keys).orderBy(*spec.order)
        )
        return df.withColumns(
            {
                name: combine(F.lit(None), aggregate(value).over(preceding_rows), value)
                for name, value in values.items()
            }
        )

    slice_window = Window.partitionBy(*spec.keys, "_slice")
    ordered_window = slice_window.orderBy(*spec.order)
    slice_columns = {"_first": F.row_number().over(ordered_window) == 1}
    for name, value in values.items():
        slice_columns[f"_earlier_{name}"] = aggregate(value).over(
            _preceding_rows_frame(ordered_window)
        )
        slice_columns[f"_whole_{name}"] = aggregate(value).over(slice_window)

    # The first rows of a group's slices share one window partition; all other rows stay partitioned by slice.
    is_first = F.col("_first")
    preceding_slices = _preceding_rows_frame(
        Window.partitionBy(*spec.keys, F.when(~is_first, F.col("_slice"))).orderBy(
            "_slice"
        )
    )
    carry_columns = {
        f"_carried_{name}": aggregate(F.when(is_first, F.col(f"_whole_{name}"))).over(
            preceding_slices
        )
        for name in values
    }
    result_columns = {
        name: combine(
            F.max(f"_carried_{name}").over(slice_window),
            F.col(f"_earlier_{name}"),
            value,
        )
        for name, value in values.items()
    }
    return (
        df.withColumn("_slice", spec.slice_by)
        .repartition(*spec.keys, "_slice")
        .withColumns(slice_columns)
        .withColumns(carry_columns)
        .withColumns(result_columns)
        .drop("_slice", *slice_columns, *carry_columns)
    )


def rank_in_large_groups(
    df: DataFrame, key: str, order_by: Sequence[Column | str], weight_column: str
) -> DataFrame:
    """Rank rows within a few large groups, such as orgs or warehouses, whose sort order has no natural slice key.

    Adds `group_position` and `position` (across all groups in key order), both 1-based, the `cumulative` weight
    within the group and the `group_total`. Slices come from sampled range partitioning, so they stay balanced
    regardless of the value distribution.
    """
    sliced = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    def sum_preceding(window: WindowSpec, column: str) -> Column:
        return or_zero(F.sum(column).over(_preceding_rows_frame(window)))

    # `offsets` has one row per group and slice, bounded by the number of groups plus the number of partitions.
    group_window = Window.partitionBy(key)
    offsets = (
        sliced.groupBy(key, "_slice")
        .agg(F.count("*").alias("rows"), total(weight_column).alias("weight"))
        .select(
            key,
            "_slice",
            sum_preceding(Window.orderBy(key, "_slice"), "rows").alias("position"),
            sum_preceding(group_window.orderBy("_slice"), "rows").alias(
                "group_position"
            ),
            sum_preceding(group_window.orderBy("_slice"), "weight").alias("cumulative"),
            F.sum("weight").over(group_window).alias("group_total"),
        )
    )
    slice_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = F.row_number().over(slice_window)
    return (
        sliced.join(offsets, [key, "_slice"])
        .withColumns(
            {
                "position": F.col("position") + row_number,
                "group_position": F.col("group_position") + row_number,
                "cumulative": F.col("cumulative")
                + or_zero(F.sum(weight_column).over(slice_window)),
            }
        )
        .drop("_slice")
    )
