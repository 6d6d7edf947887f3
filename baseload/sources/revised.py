"""Merge-on-read tables that replace groups of rows without rewriting the rest of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from baseload import schemas
from baseload.operators.joins import join_null_safe, split_by_bloom_filter
from baseload.sources.stored import (
    MAX_FOLDERS_PER_PARTITION,
    Partitioning,
    Progress,
    StoredTable,
)

_REVISION_PARTITIONING = Partitioning("revised", "int(revision > 0)")
_BASE, _CHANGES = ["0"], ["1"]


class MergeOnReadTable:
    """A base snapshot plus a change log that is merged on read and periodically compacted.

    Rows are grouped by `keys` using null-safe equality. Each change appends the new rows and one
    marker per affected group, which acts as a tombstone if the group has no rows left. A Bloom
    filter on the changed keys limits the join to base rows that may be affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        **write_options: str,
    ):
        self.schema = schema
        self.keys = list(keys)
        revision = StructField("revision", schemas.LONG, metadata={"keys": self.keys})
        stored_schema = schemas.struct(
            schema, StructType([revision]), is_marker=schemas.BOOLEAN
        )
        self.stored = StoredTable(
            spark, location, stored_schema, _REVISION_PARTITIONING, **write_options
        )

    @classmethod
    def over(cls, table: StoredTable) -> MergeOnReadTable | None:
        """Open a stored table as a merge-on-read table, or return None if it is not one."""
        fields = table.schema.fields
        keys = len(fields) > 2 and fields[-2].metadata.get("keys")
        return (
            cls(table.spark, table.location, StructType(fields[:-2]), keys)
            if keys
            else None
        )

    @property
    def version(self) -> int:
        """The number of commits to the table."""
        return self.stored.version

    @property
    def progress(self) -> Progress:
        """The input position recorded in the latest commit."""
        return self.stored.progress

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        base = self.stored.read(_BASE)
        changes = self.stored.read(_CHANGES)
        if not self.stored.folders(_CHANGES):
            return base.select(self.schema.names)
        markers = changes.where("is_marker")
        latest_revisions = markers.groupBy(self.keys).agg(
            F.max("revision").alias("revision")
        )
        changed = join_null_safe(
            changes, latest_revisions, [*self.keys, "revision"], "left_semi"
        )
        changed_keys = markers.select(self.keys)
        unmatched, candidates = split_by_bloom_filter(base, changed_keys, self.keys)
        unchanged = unmatched.union(
            join_null_safe(candidates, changed_keys, self.keys, "left_anti")
        )
        return unchanged.unionByName(changed.where("NOT is_marker")).select(
            self.schema.names
        )

    def replace(self, df: DataFrame, progress: Progress = None) -> None:
        """Overwrite the entire table with `df`."""
        self.stored.replace(
            df.selectExpr("*", "0L AS revision", "false AS is_marker"), progress
        )

    def replace_groups(
        self, groups: DataFrame, df: DataFrame, progress: Progress = None
    ) -> None:
        """Atomically replace all rows whose keys appear in `groups` with the rows in `df`."""
        if not self.stored.partitions:
            self.replace(df, progress)
            return
        markers = groups.selectExpr(*self.keys, "true AS is_marker")
        changes = df.selectExpr(*self.schema.names, "false AS is_marker")
        changes = changes.unionByName(markers, allowMissingColumns=True).hint(
            "rebalance"
        )
        self.stored.append(
            changes.selectExpr("*", f"{self.version}L AS revision"), progress
        )

    def compact(self, max_changes: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Merge the change log into the base once it exceeds `max_changes` revisions."""
        if len(self.stored.folders(_CHANGES)) > max_changes:
            self.replace(self.read(), self.progress)
