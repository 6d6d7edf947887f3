"""Sessionize resource usage into intervals of activity separated by long gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit

from baseload.functions.dates import epoch_hour
from baseload.operators.lines import RESOURCE_KEY
from baseload.parameters import ParameterError
from baseload.schemas import TOTAL_UNITS

MAX_SESSION_GAP = timedelta(minutes=150)


def sessionize_resources(
    lines: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Return one row per session; a gap of more than `max_gap` between lines starts a new one.

    Lines in a time bucket no longer than `max_gap` always share a session, so they are
    pre-aggregated map-side. This leaves one row per resource and bucket to sort, regardless of the
    number of lines.
    """
    bucket_hours = max_gap // timedelta(hours=1)
    if bucket_hours < 1:
        raise ParameterError(
            "hourly billing lines cannot show pauses of less than an hour"
        )
    started_at = col("started_at")
    line_sessions = lines.where(col("resource_id").isNotNull()).select(
        *RESOURCE_KEY,
        floor(epoch_hour(started_at) / bucket_hours).alias("slot"),
        started_at.alias("first_at"),
        started_at.alias("last_at"),
        lit(1).alias("line_count"),
        coalesce("amount", lit(0)).alias("units"),
    )
    return merge_sessions(
        _aggregate_session(line_sessions.groupBy(*RESOURCE_KEY, "slot")), max_gap
    )


def merge_sessions(
    sessions: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge a resource's sessions that overlap or are at most `max_gap` apart."""
    resource_window = Window.partitionBy(*RESOURCE_KEY).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        resource_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_sessions = sessions.withColumn(
        "after_pause", col("first_at") > max_previous_end + max_gap
    ).withColumn("session_no", count_if("after_pause").over(resource_window))
    return _aggregate_session(
        numbered_sessions.groupBy(*RESOURCE_KEY, "session_no")
    ).drop("session_no")


def _aggregate_session(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").cast(TOTAL_UNITS).alias("units"),
    )
