"""Helpers for running this package's Arrow functions in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from baseload.sources.files import Folder
from baseload.sources.scratch import new_scratch_location

SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors via shared storage, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        folder = Folder(spark, new_scratch_location(spark, "library"))
        folder.publish_bytes("baseload-source.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/baseload-source.zip")
        _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields the `schema_ddl` columns as lists or arrays."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, group_key: str, func: Callable[[pa.Table], Sequence], schema_ddl: str
) -> DataFrame:
    """Run `applyInArrow` on each group. The caller must keep group sizes bounded."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.groupBy(group_key).applyInArrow(
        lambda group: pa.table(
            _cast_to_schema(func(group), arrow_schema), schema=arrow_schema
        ),
        schema,
    )


def derive_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema_ddl: str,
    source_cols: Sequence[str] = ("text",),
    keep_sources: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `schema_ddl` columns, which `func` computes for each row from `source_cols`.

    The first source column is text, and `func` receives about `slice_bytes` of it per call. Other
    columns pass through unchanged, unless a new column with the same name replaces them.
    """
    ship_package(df.sparkSession)
    derived_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(derived_schema)
    col_names = [name.lower() for name in df.columns]
    source_indices = [col_names.index(source.lower()) for source in source_cols]
    passthrough_indices = [
        i
        for i, name in enumerate(col_names)
        if name not in derived_schema.names
        and (keep_sources or i not in source_indices)
    ]
    aliased_df = df.toDF(*(f"_{i}" for i in range(len(col_names))))
    text_col = f"_{source_indices[0]}"
    aliased_df = aliased_df.withColumn(text_col, col(text_col).cast("string"))
    schema = StructType(
        [*(aliased_df.schema[i] for i in passthrough_indices), *derived_schema]
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_col, slice_bytes):
            columns = _cast_to_schema(
                func(*(batch.column(i) for i in source_indices)), arrow_schema
            )
            yield pa.record_batch(
                [*(batch.column(i) for i in passthrough_indices), *columns],
                schema.names,
            )

    return aliased_df.mapInArrow(process_partition, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *derived_schema.names
    )


def apply_text_step(
    documents: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that filters rows or rewrites `text`, returning only the original columns."""
    col_names = documents.columns
    aliases = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(col_names)
    ]
    return step(documents.toDF(*aliases)).select(*aliases).toDF(*col_names)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action finishes instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of `slice_bytes` of `column`, overshooting by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
