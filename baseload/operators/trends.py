"""Detect linear trends, level shifts and hourly anomalies in usage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    date_add,
    desc,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from baseload.functions.dates import epoch_day, hour_of_period
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    at_least_zero,
    int_array,
    evaluate_once,
    pushdown_barrier,
    to_units,
)
from baseload.operators import series
from baseload.operators.lines import SERIES_KEY, filter_to_period, total
from baseload.parameters import (
    DAYS_PER_WEEK,
    DEFAULT_BLOCK_SIZE,
    HOURS_PER_DAY,
    ParameterError,
    Period,
)


def usage_trend(lines: DataFrame, period: Period, days_ahead: int = 30) -> DataFrame:
    """Fit a least-squares line to each series' daily means and project it over `days_ahead`."""
    num_days = period.days
    if num_days < 2:
        raise ParameterError("a trend needs at least two days")
    units = col("units")
    day_variance = (num_days * num_days - 1) / 12
    # Center the day indices and double them to keep them integers, so the covariance sum is exact.
    covariance = F.sum(units * (2 * col("day_no") - (num_days - 1))).cast("double") / (
        2 * num_days
    )
    mean = F.sum(units).cast("double") / period.hours
    slope = covariance / day_variance / HOURS_PER_DAY
    r_squared = try_divide(covariance * covariance, day_variance * var_pop(units))
    return (
        _aggregate_daily_totals(lines, period)
        .groupBy(*SERIES_KEY)
        .agg(
            mean.alias("mean_units"),
            slope.alias("slope"),
            when(F.min(units) < F.max(units), least(r_squared, lit(1.0))).alias(
                "r_squared"
            ),
            at_least_zero(mean + slope * ((num_days + days_ahead) / 2)).alias(
                "projected_units"
            ),
        )
    )


def usage_level_shifts(
    lines: DataFrame, period: Period, min_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find the change point that best splits each series' daily usage into two constant levels.

    Splitting n days with total S after k days with total Sk explains a sum of squares of
    (n Sk - k S)^2 / (n k (n - k)), so the best split can be found from running totals alone.
    """
    num_days = period.days
    if not 0 < 2 * min_days <= num_days:
        raise ParameterError(
            f"{num_days} days cannot be split into stretches of {min_days} or more"
        )
    units = col("units")
    units_before = col("units_before")
    units_overall = col("units_overall")
    days_before = col("day_no") + 1
    days_after = num_days - days_before
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contrast = (
        F.abs(units_before * num_days - units_overall * days_before) * TICKS_PER_UNIT
    )
    weights = [k * (num_days - k) for k in range(1, num_days)]
    split_score = _divide_by_sqrt(contrast.cast("double"), weights, col("day_no"))
    best_splits = (
        _aggregate_daily_totals(lines, period)
        .withColumns(
            {
                "units_before": F.sum(units).over(series_window),
                "units_overall": F.sum(units).over(unbounded_window),
                "variance": var_pop(units).over(unbounded_window),
            }
        )
        .where((least(days_before, days_after) >= min_days) & (col("variance") > 0))
        .withColumn("strength", split_score)
        .withColumn(
            "place",
            row_number().over(series_window.orderBy(desc("strength"), "day_no")),
        )
        .where(col("place") == 1)
    )
    explained_variance_ratio = F.pow(
        col("strength") / (TICKS_PER_UNIT * num_days), 2
    ) / col("variance")
    return best_splits.select(
        *SERIES_KEY,
        date_add(lit(period.start), days_before).alias("shift_date"),
        (units_before.cast("double") / (days_before * HOURS_PER_DAY)).alias(
            "mean_before"
        ),
        (
            (units_overall - units_before).cast("double") / (days_after * HOURS_PER_DAY)
        ).alias("mean_after"),
        least(explained_variance_ratio, lit(1.0)).alias("explained"),
    )


def usage_anomalies(
    lines: DataFrame, period: Period, min_difference: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return the hours with usage above twice or below half the baseline.

    Usage must also differ from the baseline by at least `min_difference`. The baseline is the
    median of the same hour on days of the same type (weekday or weekend) at most a week away.
    """
    threshold = min_difference * TICKS_PER_UNIT

    def group_by_hour_of_day(hours: Column) -> Column:
        return transform(
            int_array(
                range(hour, period.hours, HOURS_PER_DAY)
                for hour in range(HOURS_PER_DAY)
            ),
            lambda indices: transform(indices, lambda i: at_least_zero(hours[i])),
        )

    by_day, ticks, lower, upper = map(col, ("by_day", "ticks", "lower", "upper"))
    # Round the median down and up. Comparing differences is exact and cannot overflow.
    median_floor = lower + shiftright(upper - lower, 1)
    median_ceil = upper - shiftright(upper - lower, 1)
    is_high = (ticks - upper > lower) & (ticks - median_ceil >= threshold)
    is_low = (ticks < median_ceil - ticks) & (median_floor - ticks >= threshold)
    hours_of_day = (
        series.build_series_usage(lines, period)
        .select(
            *SERIES_KEY,
            posexplode(evaluate_once(col("hours"), group_by_hour_of_day)).alias(
                "hour", "by_day"
            ),
        )
        .where(array_max(by_day) - array_min(by_day) >= threshold)
    )
    hour_offset = col("day_no") * HOURS_PER_DAY + col("hour")
    return (
        _with_peer_medians(hours_of_day, period)
        .where(is_high | is_low)
        .select(
            *SERIES_KEY,
            hour_of_period(period, hour_offset).alias("usage_hour"),
            to_units(ticks).alias("units"),
            ((lower.cast("double") + upper) / (2 * TICKS_PER_UNIT)).alias(
                "usual_units"
            ),
            when(is_high, "high").otherwise("low").alias("direction"),
        )
    )


def _with_peer_medians(df: DataFrame, period: Period) -> DataFrame:
    """Explode `by_day` to one row per `day_no`, with `ticks` and the lower/upper peer medians."""
    peer_days = [
        [
            other_day
            for other_day in range(day - DAYS_PER_WEEK, day + DAYS_PER_WEEK + 1)
            if 0 <= other_day < period.days
            and period.is_weekend(other_day) == period.is_weekend(day)
        ]
        for day in range(period.days)
    ]
    # A fixed-width array is built and sorted in generated code. The -1 padding sorts first.
    width = max(map(len, peer_days))
    values_sql = ", ".join(
        f"if({i} < size(peers), by_day[peers[{i}]], -1)" for i in range(width)
    )
    last_index = width - 1
    return (
        df.select("*", posexplode(int_array(peer_days)).alias("day_no", "peers"))
        .withColumn(
            "ranked", pushdown_barrier(expr(f"sort_array(array({values_sql}))"))
        )
        .selectExpr(
            "*",
            "by_day[day_no] AS ticks",
            f"ranked[{last_index} - size(peers) div 2] AS lower",
            f"ranked[{last_index} - (size(peers) - 1) div 2] AS upper",
        )
    )


def _aggregate_daily_totals(lines: DataFrame, period: Period) -> DataFrame:
    """Sum `units` per `day_no` of the period, zero-filling missing days, partitioned by series."""
    history = (
        filter_to_period(lines, period)
        .groupBy(*SERIES_KEY, epoch_day(col("started_at")).alias("day"))
        .agg(total("amount").alias("units"))
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("day", "units")).alias("days"))
    )
    totals = series.transform_days(period, lambda day: day["units"], lit(0))
    return history.select(*SERIES_KEY, posexplode(totals).alias("day_no", "units"))


def _divide_by_sqrt(value: Column, radicands: list[int], index: Column) -> Column:
    """Compute `value / sqrt(radicands[index])` so that equal quotients give identical doubles.

    For integer values, quotients can only be equal if their radicands differ by a square factor.
    Dividing by that factor's integer square root first keeps rounding errors from breaking ties.
    """
    roots = [
        max(r for r in range(1, math.isqrt(n) + 1) if n % (r * r) == 0)
        for n in radicands
    ]
    squarefree_parts = [
        n // (root * root) for n, root in zip(radicands, roots, strict=True)
    ]
    return value / int_array(roots)[index] / sqrt(int_array(squarefree_parts)[index])
