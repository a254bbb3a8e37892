"""Parquet tables with atomic, partition-level updates."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellby.sources.files import ControlFiles
from sellby.workspace import materialize

log = logging.getLogger(__name__)

# A partition is compacted after this many appends.
MAX_APPENDS = 32


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    # Maps each partition value to the write directories that contain its rows.
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Applied load IDs: all IDs below `next_load`, plus those in `early_loads`, which arrived out of order.
    next_load: int = 0
    early_loads: list[int] = field(default_factory=list)

    def successor(self, folders: dict[str, list[str]], load_id: int | None) -> _Commit:
        next_load, applied_ids = self.next_load, {*self.early_loads, load_id} - {None}
        while next_load in applied_ids:
            next_load += 1
        return _Commit(
            self.number + 1,
            folders,
            next_load,
            sorted(n for n in applied_ids if n > next_load),
        )


class StoredTable:
    """A table partitioned by a non-null, low-cardinality column, such as day or org.

    An update writes the changed partitions to a new directory, then publishes a small commit record listing
    each partition's current directories and the load IDs applied so far. An interrupted update leaves the
    previous commit in effect, and replayed loads are detected. Only one writer at a time is supported.
    Nothing is deleted; `superseded_folders` lists what a retention job may remove.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._files = ControlFiles(spark)
        commit_files = [
            name
            for name in self._files.names(f"{path}/commits")
            if name.endswith(".json")
        ]
        latest_commit = (
            json.loads(self._files.read(f"{path}/commits/{commit_files[-1]}"))
            if commit_files
            else {}
        )
        self._commit = _Commit(**latest_commit)

    @property
    def partitions(self) -> set[str]:
        """The table's partition values, as strings."""
        return set(self._commit.folders)

    @property
    def exists(self) -> bool:
        return self._commit.number > 0

    @property
    def is_empty(self) -> bool:
        return not self._commit.folders

    def has_applied(self, load_id: int) -> bool:
        return load_id < self._commit.next_load or load_id in self._commit.early_loads

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the last commit seen by this instance."""
        selected = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        if not selected:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(1).select(null_columns).filter(F.lit(False))
        paths = [
            self._folder(folder, value)
            for value in sorted(selected)
            for folder in self._commit.folders[value]
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*paths).select(self.schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {
            row[0]
            for row in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def replace(
        self, partitions: Collection[str], df: DataFrame, load_id: int | None = None
    ) -> None:
        """Truncate `partitions` and append `df` in a single commit, compacting any fragmented partitions."""
        fragmented = self._scattered() - set(partitions)
        df = self.read(fragmented).unionByName(df.select(self.schema.names))
        self._write(
            {*partitions, *fragmented}, df.hint("rebalance", self.partition_by), load_id
        )

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append `df` once per `load_id`. Rows are written without a shuffle unless compaction is due."""
        if self.has_applied(load_id):
            return
        if self._scattered():
            self.replace((), df, load_id)
        else:
            self._write((), df.select(self.schema.names), load_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by `updates` as `merge_fn(existing, updates)`, once per `load_id`."""
        if load_id is not None and self.has_applied(load_id):
            return
        affected_partitions = set()
        if not self.is_empty:
            updates = materialize(updates)
            affected_partitions = self.partitions_of(updates)
        self.replace(
            affected_partitions,
            merge_fn(self.read(affected_partitions), updates),
            load_id,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys` using null-safe equality. A key's partition value must not change."""
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
        ]

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.alias("stored")
                .join(updates.alias("new"), join_condition, "left_anti")
                .unionByName(updates)
            )

        self.merge(df, apply_upsert)

    def add(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: int,
        keep: Column | None = None,
    ) -> None:
        """Add `df` to the stored totals, summing all non-key columns. Drop totals that fail the `keep` predicate."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]

        def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
            totals = existing.unionByName(updates).groupBy(*keys).agg(*sum_exprs)
            return totals if keep is None else totals.filter(keep)

        self.merge(df.groupBy(*keys).agg(*sum_exprs), merge_totals, load_id)

    def superseded_folders(self) -> list[str]:
        """List partition directories not referenced by the last commit. Call only when no update is running."""
        return [
            self._folder(folder, value)
            for folder in self._files.names(f"{self.path}/data")
            for value in self._values_in(folder)
            if folder not in self._commit.folders.get(value, [])
        ]

    def _scattered(self) -> set[str]:
        return {
            value
            for value, folders in self._commit.folders.items()
            if len(folders) >= MAX_APPENDS
        }

    def _write(
        self, truncated: Collection[str], df: DataFrame, load_id: int | None
    ) -> None:
        folder = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(self.partition_by).parquet(f"{self.path}/data/{folder}")
        retained = {
            value: folders
            for value, folders in self._commit.folders.items()
            if value not in truncated
        }
        written = {
            value: [*retained.get(value, []), folder]
            for value in self._values_in(folder)
        }
        commit = self._commit.successor(retained | written, load_id)
        self._files.publish(
            f"{self.path}/commits/{commit.number:012d}.json", json.dumps(asdict(commit))
        )
        self._commit = commit
        log.info(
            "commit %d of %s wrote %d partitions",
            commit.number,
            self.path,
            len(written),
        )

    def _folder(self, folder: str, value: str) -> str:
        return f"{self.path}/data/{folder}/{self.partition_by}={value}"

    def _values_in(self, folder: str) -> list[str]:
        prefix = f"{self.partition_by}="
        names = self._files.names(f"{self.path}/data/{folder}")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
