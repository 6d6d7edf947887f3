"""Forecast hourly usage and base recommendations on the forecast instead of historical usage.

The model has two parameters per series and hour of the day. The weekday level is the median of the
last three weekdays, which tracks a recent shift but ignores a single spike or gap. The weekend
factor is the median ratio of a weekend day to the weekdays of the same week, across all weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    flatten,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from baseload.functions.dates import hour_of_period
from baseload.functions.economics import breakeven_capacity, whole_blocks
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    at_least_zero,
    int_array,
    median,
    evaluate_once,
    to_units,
)
from baseload.operators import recommend
from baseload.operators.lines import SERIES_KEY
from baseload.operators.scenarios import next_period_saving, get_usage_with_next_period
from baseload.parameters import (
    DAYS_PER_WEEK,
    DEFAULT_BLOCK_SIZE,
    HOURS_PER_DAY,
    ParameterError,
    Period,
)

RECENT_WORKING_DAYS = 3
MAX_WEEKEND_FACTOR = 2.0


def usage_forecast(lines: DataFrame, period: Period) -> DataFrame:
    """Forecast each hour of the next period from this one, alongside the actual billed usage."""
    forecast_and_actual = arrays_zip("forecast", "later_hours")
    return (
        _with_forecast(lines, period)
        .select(*SERIES_KEY, posexplode(forecast_and_actual).alias("offset", "hour"))
        .select(
            *SERIES_KEY,
            hour_of_period(period.following(), col("offset")).alias("usage_hour"),
            (col("hour.forecast") / TICKS_PER_UNIT).alias("forecast_units"),
            to_units(col("hour.later_hours")).alias("actual_units"),
        )
    )


def forecast_recommendation(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Recommend blocks from both past and forecast usage, with the next-period savings of each."""
    usage = _with_forecast(lines, period).withColumn("forecast", sort_array("forecast"))
    level = breakeven_capacity(
        col("forecast"), col("breakevenpercentage"), period.hours
    )
    return (
        recommend.filter_fully_priced(
            recommend.size_purchases(usage, offers, period.hours, block_size)
        )
        .withColumn("forecast_blocks", whole_blocks(level, block_size))
        .select(
            *SERIES_KEY,
            "ratecode",
            col("blocks").alias("past_blocks"),
            next_period_saving("blocks", block_size, period).alias("past_saving"),
            "forecast_blocks",
            next_period_saving("forecast_blocks", block_size, period).alias(
                "forecast_saving"
            ),
        )
    )


def _with_forecast(lines: DataFrame, period: Period) -> DataFrame:
    if period.days < DAYS_PER_WEEK:
        raise ParameterError("a forecast needs at least a week of usage")
    next_period = period.following()
    day_types = int_array(
        int(next_period.is_weekend(day)) for day in range(next_period.days)
    )

    def predict(model: Column) -> Column:
        return evaluate_once(
            array(model["working"], model["weekend"]),
            lambda profiles: flatten(
                transform(day_types, lambda day_type: profiles[day_type])
            ),
        )

    model = evaluate_once(
        col("hours"), lambda hours: _fit_hourly_profile(hours, period)
    )
    return get_usage_with_next_period(lines, period).withColumn(
        "forecast", evaluate_once(model, predict)
    )


def _fit_hourly_profile(hours: Column, period: Period) -> Column:
    """Estimate usage in ticks for each hour of the day, on `working` and `weekend` days."""
    weeks = [
        range(end - DAYS_PER_WEEK, end)
        for end in range(period.days, DAYS_PER_WEEK - 1, -DAYS_PER_WEEK)
    ]
    workweeks = [[day for day in week if not period.is_weekend(day)] for week in weeks]
    weekends = [[day for day in week if period.is_weekend(day)] for week in weeks]

    def fit_hour(hour: Column) -> Column:
        def get_usage(days: Column) -> Column:
            return transform(
                days, lambda day: at_least_zero(hours[day * HOURS_PER_DAY + hour])
            )

        def get_weekend_ratios(weekdays: Column, weekend_days: Column) -> Column:
            return evaluate_once(
                median(get_usage(weekdays)),
                lambda baseline: transform(
                    get_usage(weekend_days), lambda x: try_divide(x, baseline)
                ),
            )

        ratios = flatten(
            zip_with(int_array(workweeks), int_array(weekends), get_weekend_ratios)
        )
        factor = coalesce(median(F.filter(ratios, lambda x: x.isNotNull())), lit(1.0))
        return evaluate_once(
            median(get_usage(int_array(workweeks[0][-RECENT_WORKING_DAYS:]))),
            lambda level: struct(
                floor(level).alias("working"),
                floor(level * least(factor, lit(MAX_WEEKEND_FACTOR)) + 0.5).alias(
                    "weekend"
                ),
            ),
        )

    return transform(int_array(range(HOURS_PER_DAY)), fit_hour)
