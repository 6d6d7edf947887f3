"""Ranks, running totals and integer ranges over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from baseload.operators.joins import join_null_safe
from baseload.sources.scratch import materialize

RANGE_CHUNK = 10_000


def split_into_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition each group into ordered slices small enough for a single task.

    Adds `slice_no`, `weight_before` (total weight of the group's preceding slices) and
    `group_weight`. A window partitioned by the keys and `slice_no`, offset by `weight_before`, is
    equivalent to a window over the whole group. Tied rows share a slice. Partition boundaries are
    sampled, so the slices are checkpointed to keep them consistent on both sides of the join.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("weight").over(group_window.orderBy("slice_no"))
    offsets = (
        sliced.groupBy(*keys, "slice_no")
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            "slice_no",
            (cumulative_weight - col("weight")).alias("weight_before"),
            F.sum("weight").over(group_window).alias("group_weight"),
        )
    )
    return join_null_safe(sliced, offsets, [*keys, "slice_no"])


def explode_range(
    df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    chunk: int = RANGE_CHUNK,
) -> DataFrame:
    """Explode an inclusive range to one row per value, distributing long ranges across tasks."""
    chunks = df.withColumn(
        "chunk_start", explode(sequence(start_col, end_col, lit(chunk)))
    )
    chunk_end = least(col("chunk_start") + (chunk - 1), col(end_col))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, explode(sequence("chunk_start", chunk_end)))
        .drop("chunk_start")
    )


def with_run_id(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Add a `run_id` for each run of consecutive positions within a group (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy(position_col)
    return df.withColumn("run_id", col(position_col) - row_number().over(window))
