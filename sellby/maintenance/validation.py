"""Data quality checks for source errors that silently drop or duplicate recommendations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.sources.schemas import SOURCE_SCHEMAS
from sellby.sources.sinks import write_table
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import new_scratch_dir

# Returns the keys of a table that violate a rule, with the number of failing rows per key as `count`.
ViolationFinder = Callable[[DataFrame, Tables], DataFrame]


class ValidationRule(NamedTuple):
    table_name: str
    name: str
    find: ViolationFinder


def check_foreign_key(key: str, referenced_table: str) -> ViolationFinder:
    """Build a check for null or orphaned `key` values. Rows are pre-aggregated, so a hot key is joined only once."""
    return (
        lambda df, tables: df.groupBy(key)
        .count()
        .join(tables[referenced_table], key, "left_anti")
    )


def check_unique(*key_cols: str) -> ViolationFinder:
    """Build a check that counts duplicate rows per key, excluding the first occurrence."""
    return (
        lambda df, _: df.groupBy(*key_cols)
        .agg((F.count("*") - 1).alias("count"))
        .filter("count > 0")
    )


def check_condition(condition: str, *key_cols: str) -> ViolationFinder:
    """Build a check for rows where a SQL condition is false or null."""
    return (
        lambda df, _: df.filter(f"({condition}) IS NOT TRUE").groupBy(*key_cols).count()
    )


RULES = (
    ValidationRule("order_line", "unknown_sku", check_foreign_key("sku", "product")),
    ValidationRule("stock_batch", "unknown_sku", check_foreign_key("sku", "product")),
    ValidationRule("inventory", "unknown_sku", check_foreign_key("sku", "product")),
    ValidationRule(
        "stock_batch",
        "unknown_warehouse",
        check_foreign_key("warehouse_id", "warehouse_dim"),
    ),
    ValidationRule(
        "inventory",
        "unknown_warehouse",
        check_foreign_key("warehouse_id", "warehouse_dim"),
    ),
    ValidationRule(
        "inbound_item",
        "unknown_warehouse",
        check_foreign_key("warehouse_id", "warehouse_dim"),
    ),
    ValidationRule(
        "promotion", "unknown_price", check_foreign_key("price_id", "product_price")
    ),
    ValidationRule("order_line", "repeated_key", check_unique("line_id")),
    ValidationRule(
        "listing_history", "repeated_key", check_unique("sku", "org", "day")
    ),
    ValidationRule(
        "cost_history", "repeated_key", check_unique("sku", "warehouse_id", "day")
    ),
    ValidationRule(
        "forecast", "repeated_key", check_unique("sku", "warehouse_id", "week_start")
    ),
    ValidationRule(
        "stock_batch", "no_expiry", check_condition("expire_epoch <> 0", "batch_id")
    ),
    ValidationRule(
        "stock_balance",
        "null_amount",
        check_condition(
            "quantity IS NOT NULL AND allocated_qty IS NOT NULL",
            "sku",
            "warehouse_id",
            "location_no",
        ),
    ),
    ValidationRule(
        "product_price",
        "unpriceable",
        check_condition(
            "cost IS NOT NULL AND coalesce(base_price, price) > 0", "price_id"
        ),
    ),
    ValidationRule(
        "product",
        "bad_limits",
        check_condition(
            "outbound_days < reminder_days AND reminder_days <= shelf_life", "sku"
        ),
    ),
)


def find_violations(
    tables: Tables, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Return one row per rule and violating `key` (serialized as JSON), with the number of failing rows."""

    def evaluate_rule(rule: ValidationRule) -> DataFrame:
        violations = rule.find(tables[rule.table_name], tables)
        key = F.struct(*(column for column in violations.columns if column != "count"))
        return violations.select(
            F.lit(rule.table_name).alias("table_name"),
            F.lit(rule.name).alias("rule"),
            F.to_json(key, {"ignoreNullFields": "false"}).alias("key"),
            F.col("count").alias("rows_failed"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_rule, rules))


def summarize_violations(
    tables: Tables, violations: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Return the checked and failed row counts for each rule."""

    def count_checked_rows(table_name: str) -> DataFrame:
        rule_names = [rule.name for rule in rules if rule.table_name == table_name]
        row_count = tables[table_name].agg(F.count("*").alias("rows_checked"))
        return row_count.select(
            F.lit(table_name).alias("table_name"),
            F.explode(F.lit(rule_names)).alias("rule"),
            "*",
        )

    checked_counts = reduce(
        DataFrame.unionByName,
        map(count_checked_rows, sorted({rule.table_name for rule in rules})),
    )
    failed_counts = violations.groupBy("table_name", "rule").agg(
        F.sum("rows_failed").alias("rows_failed")
    )
    return checked_counts.join(failed_counts, ["table_name", "rule"], "left").fillna(
        0, ["rows_failed"]
    )


def source_validation(
    spark: SparkSession, data: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Validate the schema and content of all sources, write the violating keys, and return counts per rule.

    Orphaned keys drop rows in joins, duplicate keys cause join fan-out, and a missing limit, cost or expiry prevents a
    batch from being priced. The keys to correct are written to `source_faults`.
    """
    tables = Tables.of(spark, data)
    tables.open(*SOURCE_SCHEMAS)
    violations = write_table(
        find_violations(tables),
        out_dir or new_scratch_dir(spark, "validation"),
        "source_faults",
    )
    return summarize_violations(tables, violations)
