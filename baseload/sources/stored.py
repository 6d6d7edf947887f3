"""Parquet tables with atomic commits, for clusters without a table format that supports MERGE.

Each write creates a folder under `data/`, then adds a manifest to `_commits/` listing the table's
folders. Readers see the previous snapshot until the manifest exists, so a run can safely fail at
any point. Unaffected partitions are neither read nor rewritten. Data is never deleted;
`unused_folders` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from baseload.schemas import SchemaError, validate_schema
from baseload.sources.files import Folder

Progress = int | str | None

DEFAULT_BUCKETS = 8
MAX_FOLDERS_PER_PARTITION = 32
OPEN_FILES_PER_TASK = 16

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_SINGLE_PARTITION = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the SQL expression that computes its date or numeric value."""

    name: str
    sql: str

    @classmethod
    def by_date(cls, column: str, name: str) -> Partitioning:
        return cls(name, f"cast({column} as date)")

    @classmethod
    def by_week(cls, column: str) -> Partitioning:
        return cls("week", f"trunc(cast({column} as date), 'week')")

    @classmethod
    def by_hash(cls, column: str, buckets: int = DEFAULT_BUCKETS) -> Partitioning:
        return cls("bucket", f"pmod(xxhash64({column}), {buckets})")


@dataclass(frozen=True)
class _Commit:
    """A snapshot manifest: the table's folders by partition, and those `added` by this commit."""

    number: int = 0
    schema: dict | None = None
    layout: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    added: dict[str, str] = field(default_factory=dict)
    progress: Progress = None


def _read_last_commit(commits: Folder) -> _Commit:
    name = commits.last_name("[0-9]*.json")
    return _Commit(**json.loads(commits.read_text(name))) if name else _Commit()


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    Otherwise Spark sorts and spills each task's rows by partition, even if they all share one.
    The setting is not restored, as that would fail writes other threads have planned with it.
    """
    if not int(spark.conf.get(_MAX_FILE_WRITERS_KEY)):
        spark.conf.set(_MAX_FILE_WRITERS_KEY, OPEN_FILES_PER_TASK)


class StoredTable:
    """A versioned table with a declared schema, pinned to the snapshot it opened or last wrote."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        **write_options: str,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self.write_options = write_options
        self._layout = partitioning.sql if partitioning else None
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._head = _read_last_commit(self._commits)

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> StoredTable | None:
        """Open the table at `location` for reading, or return None if it does not exist."""
        head = _read_last_commit(Folder(spark, f"{location}/_commits"))
        return (
            cls(spark, location, StructType.fromJson(head.schema))
            if head.number
            else None
        )

    @property
    def version(self) -> int:
        """The number of commits to the table."""
        return self._head.number

    @property
    def progress(self) -> Progress:
        """The input position recorded in the latest commit."""
        return self._head.progress

    @property
    def stored_layout(self) -> str | None:
        """The SQL partition expression recorded in the latest commit."""
        return self._head.layout

    @property
    def partitions(self) -> list[str]:
        """The names of the partitions that contain data."""
        return sorted(self._head.folders)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the table's Parquet folders, optionally limited to the given partitions."""
        return [
            f"{self.location}/{folder}"
            for partition, folders in self._head.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._read(self.folders(partitions))

    def last_change(self) -> tuple[list[str], DataFrame]:
        """Return the partitions and rows written by the latest commit."""
        added = self._head.added
        return sorted(added), self._read(
            [f"{self.location}/{path}" for path in added.values()]
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names (dates, weeks or buckets) for the rows in `df`."""
        values = df.selectExpr(self.partitioning.sql).distinct().collect()
        return {_NULL_PARTITION if value is None else str(value) for (value,) in values}

    def weeks_since(self, start_time: datetime) -> list[str]:
        """List partitions from the week of `start_time` onward. Requires weekly partitioning."""
        week_start = start_time.date() - timedelta(start_time.weekday())
        return [week for week in self.partitions if week >= week_start.isoformat()]

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append `df` without modifying existing rows."""
        self.replace_partitions((), df, progress)

    def replace(self, df: DataFrame, progress: Progress = None) -> None:
        """Overwrite the entire table with `df`."""
        self.replace_partitions(self.partitions, df, progress)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, progress: Progress = None
    ) -> None:
        """Atomically drop the given partitions, append `df` and record `progress`."""
        folder = self._new_folder()
        self._write(df, f"{self.location}/{folder}")
        self._commit(partitions, folder, progress)

    def replace_partitions_with_rejects(
        self,
        partitions: Collection[str],
        df: DataFrame,
        is_valid: Column,
        rejects: StoredTable,
    ) -> None:
        """Replace partitions in this table with valid rows, and in `rejects` with invalid rows.

        Rows are computed and written once, so both tables need the same schema and partitioning.
        """
        staging_path = f"{self.location}/{self._new_folder()}"
        self._write(df.withColumn("is_good", is_valid), staging_path, "is_good")
        for table, subdir in ((rejects, "is_good=false"), (self, "is_good=true")):
            folder = table._new_folder()
            Folder(self.spark, f"{staging_path}/{subdir}").move_to(
                f"{table.location}/{folder}"
            )
            table._commit(partitions, folder, None)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Rewrite partitions that appends have fragmented into more than `max_folders` folders."""
        fragmented = [
            key
            for key, folders in self._head.folders.items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.replace_partitions(fragmented, self.read(fragmented), self.progress)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded commits or interrupted writes."""
        data_folders = set()
        for name in Folder(self.spark, f"{self.location}/data").names():
            folder = f"{self.location}/data/{name}"
            subdirs = [
                subdir for subdir in Folder(self.spark, folder).names() if "=" in subdir
            ]
            data_folders |= {f"{folder}/{subdir}" for subdir in subdirs} or {folder}
        return sorted(data_folders - set(self.folders()))

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        # Unlike a zero-file scan, the optimizer knows this is empty and prunes it from later plans.
        nulls = [
            f"cast(null as {f.dataType.simpleString()}) as `{f.name}`"
            for f in self.schema
        ]
        return self.spark.range(1).selectExpr(*nulls).where("false")

    def _new_folder(self) -> str:
        """Return the next commit's data folder, raising on a schema or partitioning mismatch."""
        if self.version:
            stored_spec = (
                StructType.fromJson(self._head.schema).simpleString(),
                self._head.layout,
            )
            if stored_spec != (self.schema.simpleString(), self._layout):
                raise SchemaError(f"{self.location} holds another table: {stored_spec}")
        return f"data/{self.version + 1:06d}-{uuid4().hex}"

    def _write(self, df: DataFrame, path: str, *outer_partition_cols: str) -> None:
        validate_schema(df, self.schema, self.location)
        columns = [*(f"`{name}`" for name in self.schema.names), *outer_partition_cols]
        partition_by = list(outer_partition_cols)
        if self.partitioning is not None:
            columns.append(f"{self.partitioning.sql} AS {self.partitioning.name}")
            partition_by.append(self.partitioning.name)
            _enable_concurrent_writers(df.sparkSession)
        writer = df.selectExpr(*columns).write.partitionBy(partition_by)
        writer.options(**self.write_options).parquet(path)

    def _commit(
        self, dropped: Collection[str], folder: str, progress: Progress
    ) -> None:
        if self.partitioning is None:
            added = {_SINGLE_PARTITION: folder}
        else:
            subdirs = Folder(self.spark, f"{self.location}/{folder}").names()
            added = {
                subdir.partition("=")[2]: f"{folder}/{subdir}" for subdir in subdirs
            }
        folders = {
            key: paths
            for key, paths in self._head.folders.items()
            if key not in dropped
        }
        for partition, path in added.items():
            folders[partition] = [*folders.get(partition, ()), path]
        version = self.version + 1
        commit = _Commit(
            version, self.schema.jsonValue(), self._layout, folders, added, progress
        )
        self._commits.publish_text(f"{version:012d}.json", json.dumps(asdict(commit)))
        self._head = commit


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the stored table at `location` with `df` and read it back."""
    table = StoredTable(df.sparkSession, location, df.schema)
    table.replace(df)
    return table.read()
