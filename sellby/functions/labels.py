"""Display labels and catalogue codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths of the catalogue code prefixes that identify the department, category and sub-category.
DEPARTMENT_WIDTH = 2
CATEGORY_WIDTH = 4
SUB_CATEGORY_WIDTH = 6


def display_label(left: Column, separator: str, right: Column) -> Column:
    """Concatenate two columns with `separator`, returning null if either is null."""
    return F.concat(left.cast("string"), F.lit(separator), right)


def category_label(code: Column, width: int, label: Column) -> Column:
    """Build the label for one catalogue level, such as '1301-Tofu'."""
    return display_label(F.substring(code, 1, width), "-", label)


def department_code(code: Column) -> Column:
    return F.substring(code, 1, DEPARTMENT_WIDTH)


def category_number(code: Column) -> Column:
    """Cast a catalogue code to bigint, returning null unless it consists of one to nine ASCII digits."""
    return F.when(code.rlike(r"\A[0-9]{1,9}\z"), code.try_cast("bigint"))
