"""Shared test helpers for locating sample data, building test tables and comparing results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellby.sources.schemas import SOURCE_SCHEMAS

Rows = Sequence[Mapping[str, Any]]


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of source `name`, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write every source table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return pa.table(conn.sql(sql))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows by the non-float columns, then by the rounded float columns."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_floats = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    rounded_floats = {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if name not in non_floats
    }
    sort_keys = pa.table(non_floats | rounded_floats)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    left, right = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_source_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under `directory`, to detect whether a job rewrote it."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
