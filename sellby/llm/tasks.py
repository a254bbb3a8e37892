"""Helpers for running Python functions over Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellby.llm.scratch import resolve_hadoop_path
from sellby.workspace import new_scratch_dir

# The columns of one batch in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]
BlockFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_blocks(rows: DataFrame, function: BlockFunction, schema: str) -> DataFrame:
    """Apply `function` to the Arrow batches of each partition."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        ),
        schema,
    )


def stream_groups(
    rows: DataFrame, keys: Sequence[str], function: BlockFunction, schema: str
) -> DataFrame:
    """Group by `keys` and apply `function` to the Arrow batches of each group."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield _to_record_batch(columns, arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group as a single Arrow table. The caller must ensure groups fit in task memory."""
    return stream_groups(
        rows, keys, lambda batches: function(pa.Table.from_batches(batches)), schema
    )


def with_computed_columns(
    rows: DataFrame, function: BlockFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in `schema`. `function` receives only `inputs` and must yield one output row per input row."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in function(map(pa.RecordBatch.from_struct_array, structs)):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_col = temp_column_name()
    rows = rows.withColumn(
        result_col,
        compute_udf(F.struct(*(column.alias(name) for name, column in inputs.items()))),
    )
    return flatten_struct(rows, result_col, arrow_schema.names)


def flatten_struct(
    rows: DataFrame, struct_col: str, fields: Sequence[str]
) -> DataFrame:
    """Replace `struct_col` with its `fields` as top-level columns, overwriting any columns of the same name."""
    return (
        rows.drop(*fields)
        .withColumns({name: F.col(struct_col)[name] for name in fields})
        .drop(struct_col)
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed on them."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    path = new_scratch_dir(spark, "code") + ".zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
