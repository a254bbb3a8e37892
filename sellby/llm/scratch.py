"""Intermediate tables for a single operator run, stored in a scratch directory shared by all executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.workspace import new_scratch_dir

# Parquet options for megabyte-sized rows. A row group is read all at once, so limit each to a few rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "2",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Scratch:
    """Temporary directory for tables that truncate lineage and survive executor loss. Deleted on context exit.

    Any result that depends on these tables must be materialized inside the `with` block.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_dir(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so it can be reused without recomputation."""
        path = self.new_path()
        with releasing_shuffles(self._spark):
            # Most columns are hashes, which do not benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
        """Materialize `df` with an increasing, non-consecutive id ordered by `order_cols`, which must have no ties."""
        return self.table(
            df.orderBy(*order_cols).withColumn(id_col, F.monotonically_increasing_id())
        )
