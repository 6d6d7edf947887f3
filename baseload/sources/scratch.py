"""Scratch space in the shared folder configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="baseload-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def measured(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that the planner has accurate size statistics.

    Use this for derived tables joined to raw billing data. A table under the session's broadcast
    threshold avoids shuffling the billing data, an optimization that size estimates often miss.
    """
    location = new_scratch_location(df.sparkSession, "measured")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
