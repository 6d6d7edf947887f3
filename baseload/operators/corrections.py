"""Billing corrections: updated, inserted and deleted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, max_by, struct, when

from baseload.functions.vectors import sum_by_hour
from baseload.operators.joins import join_null_safe
from baseload.operators.lines import SERIES_KEY
from baseload.operators.series import daily_usage

UPSERT = "upsert"
DELETE = "delete"


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each line.

    The output is also a valid input, so corrections can be applied in any order or replayed.
    """
    latest = max_by(struct(*corrections.columns), struct("issued_at", "correction_id"))
    return (
        corrections.where(col("change_type").isin(UPSERT, DELETE))
        .groupBy("line_id")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def get_upserted_lines(latest_corrections: DataFrame) -> DataFrame:
    """Filter the latest corrections to upserts."""
    return latest_corrections.where(col("change_type") == UPSERT)


def aggregate_signed_usage(lines: DataFrame) -> DataFrame:
    """Aggregate daily usage and its `lines` count; a `sign` of 1 adds a line and -1 retracts it."""
    signed_lines = lines.withColumn("amount", expr("if(sign < 0, -amount, amount)"))
    return daily_usage(signed_lines, SERIES_KEY, F.sum("sign").alias("lines"))


def net_daily_usage(signed_usage: DataFrame) -> DataFrame:
    """Sum signed usage per series, day and SKU, dropping groups with no remaining lines."""
    return (
        signed_usage.groupBy(*SERIES_KEY, "day", "sku")
        .agg(
            F.sum("lines").alias("lines"),
            bit_or("billed").alias("billed"),
            sum_by_hour("hours[{hour}]").alias("hours"),
        )
        .where("lines > 0")
    )


def diff_recommendations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the recommendations that were added or removed, or whose level changed."""
    keys = [*SERIES_KEY, "ratecode"]

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys, *(col(c).alias(f"{prefix}_{c}") for c in ("level", "blocks"))
        )

    old_level = col("old_level")
    new_level = col("new_level")
    change_kind = (
        when(old_level.isNull(), "added")
        .when(new_level.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_null_safe(
            select_prefixed(before, "old"), select_prefixed(after, "new"), keys, "full"
        )
        .where(~old_level.eqNullSafe(new_level))
        .withColumn("change_kind", change_kind)
        .select(
            *keys, "change_kind", "old_level", "old_blocks", "new_level", "new_blocks"
        )
    )
