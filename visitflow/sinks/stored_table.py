"""Parquet tables with upserts and atomic commits.

Plain Parquet has no upsert, and overwriting a directory in place loses data if the job fails
mid-write. Each load therefore writes only the changed partitions to a new directory, then commits
a small manifest that lists the current directories::

    <table>/loads/<id>/month=2026-04/part-....parquet
    <table>/versions/0000000007.json

A load that fails before the commit leaves the table unchanged. Concurrent writers are not
supported. Files are never deleted; :meth:`StoredTable.superseded_folders` lists the directories
that a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitflow import files
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.reports import REPORT_KEY
from visitflow.workspace import materialize, scratch_scope

MAX_LOADS_PER_PARTITION = 256


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column name and a non-null SQL expression for its value."""

    name: str
    expression: str


UNPARTITIONED = Partitioning("part", "'all'")


def partition_by_month(column: str) -> Partitioning:
    """Partition by month of a date, timestamp or string column, falling back to ``undated``."""
    date_expr = f"CAST(try_cast(`{column}` AS DATE) AS STRING)"
    return Partitioning("month", f"coalesce(left({date_expr}, 7), 'undated')")


def by_day(column: str) -> Partitioning:
    """Partition by day of a non-null date or timestamp column."""
    return Partitioning("day", f"CAST(to_date(`{column}`) AS STRING)")


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition on ``column`` into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(xxhash64(`{column}`), {num_buckets})")


def partition_by_range(column: str, width: int, num_partitions: int) -> Partitioning:
    """Partition by ranges of ``width`` consecutive ids, wrapping after ``num_partitions``."""
    return Partitioning("ids", f"pmod(`{column}` div {width}, {num_partitions})")


def combine_partitionings(outer: Partitioning, inner: Partitioning) -> Partitioning:
    """Combine two partition specs into a composite one that sorts by ``outer`` first."""
    expression = f"concat({outer.expression}, '_', {inner.expression})"
    return Partitioning(f"{outer.name}_{inner.name}", expression)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    divided_by: str | None = None
    loads_by_partition: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    # Number of leading loads in each partition that were produced by compaction.
    gathered: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. Rows with the same ``key`` must map to the same partition.

    Non-idempotent writes accept a streaming ``batch`` id and are skipped if that batch has
    already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partitioning: Partitioning = UNPARTITIONED,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.key = tuple(key)
        self.partitioning = partitioning

    def exists(self) -> bool:
        return self._current().number > 0

    def folders(self) -> list[str]:
        """List the Parquet directories of the current version, for external readers."""
        version = self._current()
        return self._folders(version, version.loads_by_partition)

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted loads. Do not call during a load."""
        all_folders = {
            f"{self.path}/loads/{load_id}/{partition}"
            for load_id in files.list_names(self.spark, f"{self.path}/loads")
            for partition in files.list_names(
                self.spark, f"{self.path}/loads/{load_id}"
            )
        }
        return sorted(all_folders - set(self.folders()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        version = self._stored()
        return self._read(version, version.loads_by_partition)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` maps to, without listing the others."""
        version = self._stored()
        self._check_division(version)
        return self._read(version, self._partitions_of(df))

    def read_from(self, min_value: str) -> DataFrame:
        """Read the partitions from a given month or day onward, such as ``"2026-04"``."""
        version = self._stored()
        start = f"{self.partitioning.name}={min_value}"
        self._check_division(version)
        return self._read(
            version, [name for name in version.loads_by_partition if name >= start]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self._current()
        self._publish(version, df, replaced=version.loads_by_partition)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows without checking for duplicate keys."""
        version = self._current()
        if batch is None or batch > version.last_batch:
            self._add(version, df, batch)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        version = self._current()
        with scratch_scope(self.spark):
            if version.loads_by_partition:
                df = materialize(df)
                existing_df = self._read(version, self._partitions_of(df))
                df = lookup_join(
                    df, existing_df.select(*self.key), self._keys(), "left_anti"
                )
            self._add(version, df)

    def upsert(
        self, df: DataFrame, remove: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing all existing rows with a matching key.

        Existing rows that match a key in ``remove`` are deleted in the same commit.
        """
        changes_df = df.withColumn("_stays", F.lit(True))
        if remove is not None:
            changes_df = union_all(
                [changes_df, remove.withColumn("_stays", F.lit(False))]
            )

        def apply_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            changed_keys = incoming.select(*self._keys()).distinct()
            unchanged = lookup_join(existing, changed_keys, self.key, "left_anti")
            return union_all(
                [unchanged.drop("_stays"), incoming.filter("_stays").drop("_stays")]
            )

        self.merge(changes_df, apply_changes, batch)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions that ``df`` maps to with ``merge_fn(existing, df)``."""
        version = self._current()
        if batch is not None and batch <= version.last_batch:
            return
        if not version.loads_by_partition:
            self._publish(version, merge_fn(df.limit(0), df), batch=batch)
            return
        with scratch_scope(self.spark):
            df = materialize(df)
            if affected := self._partitions_of(df):
                self._publish(
                    version,
                    merge_fn(self._read(version, affected), df),
                    affected,
                    batch,
                )

    def _keys(self) -> tuple[str, ...]:
        if not self.key:
            raise ValueError(f"the table at {self.path} was opened without a key")
        return self.key

    def _current(self) -> _TableVersion:
        latest_manifest = files.find_max_name(
            self.spark, f"{self.path}/versions", "*.json"
        )
        if latest_manifest is None:
            return _TableVersion()
        text = files.read_text(self.spark, f"{self.path}/versions/{latest_manifest}")
        return _TableVersion(**json.loads(text))

    def _stored(self) -> _TableVersion:
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return version

    def _partitions_of(self, df: DataFrame) -> list[str]:
        values = df.selectExpr(self.partitioning.expression).distinct().collect()
        return [f"{self.partitioning.name}={value}" for (value,) in values]

    def _folders(
        self, version: _TableVersion, partitions: Collection[str]
    ) -> list[str]:
        return [
            f"{self.path}/loads/{load_id}/{partition}"
            for partition in sorted(partitions)
            for load_id in version.loads_by_partition.get(partition, ())
        ]

    def _read(self, version: _TableVersion, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if folders := self._folders(version, partitions):
            return self.spark.read.schema(schema).parquet(*folders)
        null_columns = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(0).select(*null_columns)

    def _add(
        self, version: _TableVersion, df: DataFrame, batch: int | None = None
    ) -> None:
        """Append rows and compact accumulated small loads. Each row is compacted at most once."""
        retained, to_compact = {}, {}
        for partition, loads in version.loads_by_partition.items():
            offset = version.gathered.get(partition, 0)
            if len(loads) - offset >= MAX_LOADS_PER_PARTITION:
                retained[partition], to_compact[partition] = (
                    loads[:offset],
                    loads[offset:],
                )
        if to_compact:
            uncompacted_df = self._read(
                replace(version, loads_by_partition=to_compact), to_compact
            )
            df = uncompacted_df.unionByName(df)
            counts = version.gathered | {
                name: len(loads) + 1 for name, loads in retained.items()
            }
            remaining_loads = version.loads_by_partition | retained
            version = replace(
                version, loads_by_partition=remaining_loads, gathered=counts
            )
        self._publish(version, df, batch=batch)

    def _check_division(self, version: _TableVersion) -> None:
        if version.divided_by != self.partitioning.expression:
            raise ValueError(
                f"the table at {self.path} is divided by {version.divided_by}"
            )

    def _check_layout(self, version: _TableVersion, df: DataFrame) -> None:
        """Raise if the schema or partitioning differs from that of the existing data."""
        self._check_division(version)
        schema = StructType.fromJson(version.schema)
        if {(column.name, column.dataType.simpleString()) for column in schema} != set(
            df.dtypes
        ):
            raise ValueError(
                f"the table at {self.path} has the columns {schema.simpleString()}"
            )

    def _publish(
        self,
        version: _TableVersion,
        df: DataFrame,
        replaced: Collection[str] = (),
        batch: int | None = None,
    ) -> None:
        loads = {
            partition: list(load_ids)
            for partition, load_ids in version.loads_by_partition.items()
            if partition not in replaced
        }
        if loads:
            self._check_layout(version, df)

        load_id = uuid.uuid4().hex
        name = self.partitioning.name
        # Rebalancing splits a large partition over several tasks and keeps a small one in one file.
        partitioned_df = df.withColumn(name, F.expr(self.partitioning.expression))
        if self.partitioning != UNPARTITIONED:
            partitioned_df = partitioned_df.hint("rebalance", name)
        partitioned_df.write.partitionBy(name).parquet(f"{self.path}/loads/{load_id}")

        for partition in files.list_names(self.spark, f"{self.path}/loads/{load_id}"):
            loads.setdefault(partition, []).append(load_id)
        next_version = _TableVersion(
            number=version.number + 1,
            schema=df.schema.jsonValue(),
            divided_by=self.partitioning.expression,
            loads_by_partition=loads,
            last_batch=version.last_batch if batch is None else batch,
            gathered={
                name: n for name, n in version.gathered.items() if name not in replaced
            },
        )
        file_name = f"{next_version.number:010}.json"
        text = json.dumps(asdict(next_version))
        files.publish_text(self.spark, f"{self.path}/versions", file_name, text)


def report_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table keyed by facility and date, and partitioned by month."""
    return StoredTable(spark, path, REPORT_KEY, partition_by_month("visit_date"))
