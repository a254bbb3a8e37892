"""Storage-independent access to a run's input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellby.operators.lookups import broadcast_if_small
from sellby.sources.files import ControlFiles
from sellby.sources.schemas import LOOKUP_SCHEMAS, SOURCE_SCHEMAS, check_schema
from sellby.workspace import run_in_parallel

# Shuffling by warehouse or org would skew a fact table onto a few tasks, and Spark cannot estimate the size of a
# database table. Broadcast the warehouse dimension explicitly, up to this many rows (a few megabytes).
BROADCAST_WAREHOUSES = 20_000
# Up to this many files, fetching metadata file by file is faster than listing them with a Spark job.
FEW_FILES = 200

_SCHEMAS = SOURCE_SCHEMAS | LOOKUP_SCHEMAS
_LOOKUP_PARENT_TABLES = {
    "warehouse_map": "warehouse_dim",
    "exemptions": "product",
    "price_floors": "product",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


class Tables:
    """Input tables accessed by name, e.g. `tables["order_line"]`.

    Each table is loaded lazily and validated against its expected schema, so a mismatch fails the run at
    planning time instead of silently producing a null column.
    """

    def __init__(
        self, spark: SparkSession, read: Callable[[str], DataFrame], **given: DataFrame
    ):
        self.spark = spark
        self._read = read
        self._given = given
        self._opened = {
            name: check_schema(df, _SCHEMAS[name], name) for name, df in given.items()
        }

    @classmethod
    def of(cls, spark: SparkSession, data: Inputs) -> Tables:
        """Return `data` if it is already a `Tables` instance; otherwise treat it as an input directory."""
        return data if isinstance(data, Tables) else cls.from_folder(spark, data)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Read tables from `<data_dir>/<name>.parquet`."""
        return cls(spark, lambda name: spark.read.parquet(table_path(data_dir, name)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Read tables or views registered in the catalog as `<database>.<name>`."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables or lookups overridden."""
        return Tables(self.spark, self._read, **(self._given | overrides))

    def open(self, *names: str) -> list[DataFrame]:
        """Load and validate the named tables in parallel."""
        pending = [name for name in names if name not in self._opened]
        run_in_parallel(
            self.spark, *(partial(self.__getitem__, name) for name in pending)
        )
        return [self[name] for name in names]

    def is_given(self, name: str) -> bool:
        """Return whether the caller supplied an override for this table or lookup."""
        return name in self._given

    def fingerprint(self, *names: str) -> str:
        """Compute a checksum that detects changes to the named tables and any overrides.

        File-backed tables are hashed by file path, size and modification time. Overrides and all other tables
        require a full scan.
        """
        hashes, files = [], set()
        for name in sorted({*names, *self._given}):
            table_files = [] if self.is_given(name) else self[name].inputFiles()
            files.update(map(unquote, table_files))
            if not table_files:
                hashes.append(
                    self[name].select(
                        F.xxhash64(
                            F.lit(name), F.to_json(F.struct("*"), {"timeZone": "UTC"})
                        )
                    )
                )
        checksum_inputs: list[object] = sorted(self._given)
        if len(files) <= FEW_FILES:
            get_file_metadata = ControlFiles(self.spark).stamp
            checksum_inputs += [
                (path, get_file_metadata(path)) for path in sorted(files)
            ]
        else:
            files_df = self.spark.read.format("binaryFile").load(sorted(files))
            hashes.append(
                files_df.select(F.xxhash64("path", "length", "modificationTime"))
            )
        if hashes:
            all_hashes = reduce(DataFrame.union, hashes).toDF("mark")
            checksum_inputs += all_hashes.agg(
                F.sum(F.col("mark").cast("decimal(38)"))
            ).first()
        return hashlib.sha256(repr(checksum_inputs).encode()).hexdigest()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def _load(self, name: str) -> DataFrame:
        schema = _SCHEMAS[name]
        if name in _LOOKUP_PARENT_TABLES:
            return self[_LOOKUP_PARENT_TABLES[name]].select(schema.names).dropna()
        df = check_schema(self._read(name), schema, name)
        return (
            broadcast_if_small(df, BROADCAST_WAREHOUSES)
            if name == "warehouse_dim"
            else df
        )


# A query's input: a directory of Parquet tables, or a `Tables` instance backed by any source.
Inputs = str | Tables


def read_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read a single table and validate its schema."""
    return Tables.of(spark, data)[name]
