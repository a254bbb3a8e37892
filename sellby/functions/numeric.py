"""Rounding and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(value: Column) -> Column:
    """Round half to even to two decimals, using doubles. `round` and `bround` use decimal strings and can differ."""
    return F.rint(value * 100) / 100


def round_to_multiple(value: Column, multiple: int) -> Column:
    """Round to the nearest multiple, half to even."""
    return F.rint(value / multiple) * multiple


def round_to_bigint(value: Column) -> Column:
    """Round to the nearest bigint, half to even."""
    return F.rint(value).try_cast("bigint")


def bigint_lit(value: int | None) -> Column:
    """Return a bigint literal."""
    return F.lit(value).cast("bigint")


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return F.greatest(value, F.lit(0))


def or_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally only over rows matching `where`. An empty sum is 0."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return or_zero(F.sum(value))
