"""Estimates with known error bounds: full-history summaries and sampling uncertainty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from baseload.functions import kernels
from baseload.functions.dates import month_start
from baseload.functions.economics import breakeven_hours
from baseload.functions.vectors import at_least_zero, to_units
from baseload.operators import recommend, series
from baseload.operators.lines import SERIES_KEY
from baseload.parameters import DEFAULT_BLOCK_SIZE, HOURS_PER_DAY, Period

# A sketch of 2^14 hashes is exact up to that many IDs and has a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14

_ROWS_PER_KERNEL_CALL = 128


def approx_breakeven_levels(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute break-even levels over a period of any length.

    A rank error of 1% is allowed, but this implementation is exact. Only a series' billed days are
    sorted (70 kB per year of data), so an old outlier line that extends the period adds no cost.
    """
    usage = series.build_period_history(lines, period).selectExpr(
        *SERIES_KEY, "array_max(days.sku) AS sku", "flatten(days.hours) AS hours"
    )
    return recommend.size_purchases(usage, offers, period.hours, block_size).select(
        *SERIES_KEY,
        "ratecode",
        lit(period.hours).cast("long").alias("window_hours"),
        "breakevenpercentage",
        "level",
        "blocks",
    )


def approx_distinct_resources(lines: DataFrame) -> DataFrame:
    """Estimate each region's distinct resource count per day, per month and overall.

    Sketches are built once per day and unioned for longer periods. A theta sketch keeps the
    smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    day = col("started_at").cast("date")
    # Hash the IDs first because the sketch ignores empty strings.
    daily_sketches = (
        lines.where(col("resource_id").isNotNull())
        .select("region", day.alias("day"), xxhash64("resource_id").alias("resource"))
        .groupBy("region", "day")
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg("resource", SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("month", month_start(col("day")))
    )
    period_kind = when(col("day").isNotNull(), "day").when(
        col("month").isNotNull(), "month"
    )
    return (
        daily_sketches.groupingSets(
            [["region", "day"], ["region", "month"], ["region"]],
            "region",
            "day",
            "month",
        )
        .agg(
            F.sum("lines").alias("line_count"),
            theta_union_agg("sketch", SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .select(
            "region",
            period_kind.otherwise("all").alias("period_kind"),
            coalesce("day", "month").alias("period_start"),
            "line_count",
            theta_sketch_estimate("sketch").alias("resource_count"),
        )
    )


def level_confidence_interval(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    low: float = 0.05,
    high: float = 0.95,
) -> DataFrame:
    """Return each recommended level with a bootstrap confidence interval from resampling days."""
    rank = breakeven_hours(col("breakevenpercentage"), period.hours)
    bounds = _bootstrap_levels(
        col("hours"), coalesce(rank, lit(1)), period, (low, high)
    )
    return (
        recommend.filter_fully_priced(
            recommend.size_purchases_for_period(lines, offers, period)
        )
        .withColumn("bounds", when(rank.isNotNull(), bounds))
        .select(
            *SERIES_KEY,
            "ratecode",
            "level",
            to_units(at_least_zero(col("bounds")[0])).alias("low_level"),
            to_units(at_least_zero(col("bounds")[1])).alias("high_level"),
        )
    )


def _bootstrap_levels(
    hours: Column, rank: Column, period: Period, quantiles: tuple[float, ...]
) -> Column:
    shape = (-1, period.days, HOURS_PER_DAY)

    @arrow_udf("array<long>")
    def resample(vectors: pa.Array, ranks: pa.Array) -> pa.Array:
        usage = vectors.flatten().to_numpy().reshape(shape)
        rank_values = ranks.to_numpy()
        levels = np.empty((len(usage), len(quantiles)), np.int64)
        for start in range(0, len(usage), _ROWS_PER_KERNEL_CALL):
            batch = slice(start, start + _ROWS_PER_KERNEL_CALL)
            for i, quantile in enumerate(quantiles):
                levels[batch, i] = kernels.bootstrap_level(
                    usage[batch], rank_values[batch], quantile
                )
        return pa.array(levels.tolist(), pa.list_(pa.int64()))

    return resample(hours, rank)
