"""Predict which resources will soon stop using capacity, so that nothing is reserved for them.

The model is trained on historical snapshots with known outcomes. It uses a few binned features,
so Spark aggregates any number of examples into exact counts for at most a few hundred
combinations, and the logistic regression on those counts is deterministic.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    bit_count,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    lit,
    shiftright,
    size,
    struct,
)

from baseload.functions.dates import epoch_day
from baseload.functions.vectors import TICKS_PER_UNIT, at_least_zero, int_array
from baseload.operators import series
from baseload.operators.lines import RESOURCE_KEY, filter_to_period
from baseload.parameters import DAYS_PER_WEEK, Period, require_positive
from baseload.sources.scratch import materialize

LOOKBACK_DAYS = 2 * DAYS_PER_WEEK
TRAINING_DAYS = DAYS_PER_WEEK

# Bin edges for each feature.
FEATURE_BINS = {
    "billed_days": (2, 3, 7, 13),
    "hours_on_last_day": (6, 12, 22),
    "billed_late_in_day": (1,),
    "weekly_change": (0.4, 0.6, 0.75, 0.9, 1.1),
}
RIDGE_PENALTY = 1.0
MAX_NEWTON_STEPS = 200
CONVERGENCE_TOLERANCE = 1e-6


def resource_retirement_risk(
    lines: DataFrame,
    today: date,
    notice_days: int = 14,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Estimate the retirement `risk` of each resource billed on the day before `today`.

    A resource is retired if it has no line items in the week after the notice period. `risk` uses
    only lines from before `today`; `retired` is the outcome observed in later lines. The model is
    trained on all resources in the latest `training_days` daily snapshots with known outcomes.
    """
    require_positive("training_days", training_days)
    horizon = notice_days + DAYS_PER_WEEK
    span = Period(
        today - timedelta(horizon + training_days - 1 + LOOKBACK_DAYS),
        today + timedelta(horizon),
    )
    activity = materialize(_aggregate_daily_activity(lines, span))
    today_offset = (today - span.start).days
    training_offsets = [today_offset - horizon - lag for lag in range(training_days)]
    log_odds = _fit_logistic_regression(
        _build_examples(activity, training_offsets, notice_days)
    )
    return _build_examples(activity, [today_offset], notice_days).select(
        *RESOURCE_KEY, "retired", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _aggregate_daily_activity(lines: DataFrame, span: Period) -> DataFrame:
    """Build per-resource arrays of daily `ticks` and `billed` hour bitmasks covering the span."""
    return (
        filter_to_period(lines, span)
        .where(col("resource_id").isNotNull())
        .groupBy(*RESOURCE_KEY, epoch_day(col("started_at")).alias("day"))
        .agg(
            (F.sum(at_least_zero(col("amount"))).cast("double") * TICKS_PER_UNIT).alias(
                "ticks"
            ),
            expr("bit_or(shiftleft(1, hour(started_at))) AS billed"),
        )
        .groupBy(*RESOURCE_KEY)
        .agg(collect_list(struct("day", "ticks", "billed")).alias("days"))
        .select(
            *RESOURCE_KEY,
            series.transform_days(span, lambda day: day["ticks"], lit(0)).alias(
                "ticks"
            ),
            series.transform_days(span, lambda day: day["billed"], lit(0)).alias(
                "billed"
            ),
        )
    )


def _build_examples(
    activity: DataFrame, as_of_offsets: list[int], notice_days: int
) -> DataFrame:
    """Build binned features and labels at each day offset for resources billed the day before."""
    as_of_offset = col("now")
    previous_day_mask = col("billed")[as_of_offset - 1]

    def slice_days(column: str, start: int, count: int) -> Column:
        return F.slice(column, as_of_offset + start + 1, count)

    def sum_week(start: int) -> Column:
        return aggregate(
            slice_days("ticks", start, DAYS_PER_WEEK), lit(0.0), lambda acc, x: acc + x
        )

    features = {
        "billed_days": size(
            array_remove(slice_days("billed", -LOOKBACK_DAYS, LOOKBACK_DAYS), 0)
        ),
        "hours_on_last_day": bit_count(previous_day_mask),
        "billed_late_in_day": shiftright(previous_day_mask, 22),
        "weekly_change": (sum_week(-DAYS_PER_WEEK) + 1)
        / (sum_week(-LOOKBACK_DAYS) + 1),
    }
    bins = [
        sum((col(name) >= edge).cast("int") for edge in edges).alias(name)
        for name, edges in FEATURE_BINS.items()
    ]
    is_retired = array_max(slice_days("billed", notice_days, DAYS_PER_WEEK)) == 0
    return (
        activity.withColumn("now", explode(int_array(as_of_offsets)))
        .where(previous_day_mask != 0)
        .withColumns(features)
        .select(*RESOURCE_KEY, *bins, is_retired.alias("retired"))
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a ridge logistic regression with one weight per bin, and return its log-odds."""
    counts = (
        examples.groupBy(*FEATURE_BINS).agg(F.count("*"), count_if("retired")).collect()
    )
    groups = np.array(sorted(counts), dtype=np.int64).reshape(-1, len(FEATURE_BINS) + 2)
    n_examples = groups[:, -2]
    n_retired = groups[:, -1]
    bins_per_feature = [len(edges) + 1 for edges in FEATURE_BINS.values()]
    design = np.hstack(
        [np.eye(n_bins)[groups[:, i]] for i, n_bins in enumerate(bins_per_feature)]
    )

    weights = np.zeros(sum(bins_per_feature))
    for _ in range(MAX_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n_retired - n_examples * risk) - RIDGE_PENALTY * weights
        hessian = (
            design.T * (n_examples * risk * (1 - risk))
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            break
    else:
        raise RuntimeError(
            f"the retirement model did not settle in {MAX_NEWTON_STEPS} steps"
        )

    feature_weights = zip(
        FEATURE_BINS, np.split(weights, np.cumsum(bins_per_feature)[:-1]), strict=True
    )
    return sum(
        lit(bin_weights.tolist())[col(name)] for name, bin_weights in feature_weights
    )
