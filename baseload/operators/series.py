"""Aggregate billing lines into one row per series, with hourly usage stored as a vector.

In most jobs this is the only step that scans the full bill. Lines are aggregated map-side into one
row per series, day and SKU with 24 hourly slots, so each key is shuffled once per day rather than
once per hour, and even a heavily skewed series produces only a few rows per task. Each series then
collects one entry per billed day, regardless of its number of lines or resources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    hour,
    inline,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    transform,
)

from baseload.functions.dates import epoch_day
from baseload.functions.vectors import (
    evaluate_once,
    pushdown_barrier,
    sum_by_hour,
    to_ticks,
    zeros,
)
from baseload.operators.lines import SERIES_KEY, filter_to_period
from baseload.parameters import HOURS_PER_DAY, Period


def with_time_slots(lines: DataFrame) -> DataFrame:
    """Add each line's epoch `day`, `hour` of day and amount in `ticks`."""
    started_at = col("started_at")
    return lines.withColumns(
        {
            "day": epoch_day(started_at),
            "hour": hour(started_at),
            "ticks": coalesce(to_ticks(col("amount")), lit(0)),
        }
    )


def daily_usage(
    lines: DataFrame, keys: Sequence[str] = SERIES_KEY, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate by keys, `day` and `sku` into 24 `hours` in ticks and a `billed` hour bitmask."""
    by_day = with_time_slots(lines).groupBy(*keys, "day", "sku")
    return by_day.agg(*_day_aggregates(lines), *extra_aggregates)


def aggregate_daily_usage(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEY, *extra_aggregates: Column
) -> DataFrame:
    """Roll up daily usage to one row per key and day, keeping the maximum SKU."""
    return daily.groupBy(*keys, "day").agg(
        expr("max(sku) AS sku"),
        expr("bit_or(billed) AS billed"),
        sum_by_hour("hours[{hour}]", _is_ansi_enabled(daily)).alias("hours"),
        *extra_aggregates,
    )


def billed_days(lines: DataFrame) -> DataFrame:
    """Return one row per series and billed day, partitioned by series."""
    return aggregate_daily_usage(daily_usage(lines).repartition(*SERIES_KEY))


def collect_daily_history(
    daily: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Collect rows unique by key and day into a *history*: one row per key, `days` unordered."""
    days_sql = (
        "collect_list(if(day IS NULL, null, struct(day, sku, billed, hours))) AS days"
    )
    return daily.groupBy(*keys).agg(expr(days_sql), *extra_aggregates)


def build_usage_history(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build usage histories from daily rows, partitioned by `keys`."""
    return collect_daily_history(
        aggregate_daily_usage(daily.repartition(*keys), keys), keys
    )


def combine_histories(histories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up histories to coarser keys, pre-aggregating by day map-side to handle skew."""
    return collect_daily_history(
        aggregate_daily_usage(histories.select(*keys, inline("days")), keys), keys
    )


def slice_history_by_period(history: DataFrame, period: Period) -> DataFrame:
    """Filter to histories billed in the period and add their `sku` and `hours` vector for it.

    A series is priced by the maximum SKU it was billed under during the period.
    """
    days = _days_between(period.first_day, period.end_day)
    return history.where(size(days) > 0).withColumns(
        {"sku": array_max(days["sku"]), "hours": hourly_vector(period)}
    )


def slice_history_by_windows(
    history: DataFrame, first_day: Column, end_day: Column
) -> DataFrame:
    """Like `slice_history_by_period`, but with a per-row window given in epoch days.

    `hours` contains only the billed days, unordered, so a window can be any length.
    """
    sliced_history = history.withColumn(
        "days", pushdown_barrier(_days_between(first_day, end_day))
    )
    return sliced_history.where("size(days) > 0").selectExpr(
        "* EXCEPT (days)", "array_max(days.sku) AS sku", "flatten(days.hours) AS hours"
    )


def build_period_history(
    lines: DataFrame, period: Period, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build usage histories from the lines that start in the period."""
    return build_usage_history(daily_usage(filter_to_period(lines, period), keys), keys)


def build_series_usage(lines: DataFrame, period: Period) -> DataFrame:
    """Return one row per series billed in the period, with its `sku` and `hours` vector."""
    return with_hourly_vector(build_period_history(lines, period), period)


def build_series_usage_with_sums(
    lines: DataFrame, period: Period, **sql_exprs: str
) -> DataFrame:
    """Like `build_series_usage`, but also sum each named SQL expression in the same scan."""
    daily_sums = [
        expr(f"sum({sql_expr}) AS {name}") for name, sql_expr in sql_exprs.items()
    ]
    sums = [F.sum(name).alias(name) for name in sql_exprs]
    daily = daily_usage(
        filter_to_period(lines, period), SERIES_KEY, *daily_sums
    ).repartition(*SERIES_KEY)
    return with_hourly_vector(
        collect_daily_history(
            aggregate_daily_usage(daily, SERIES_KEY, *sums), SERIES_KEY, *sums
        ),
        period,
    )


def build_series_usage_with_resources(lines: DataFrame, period: Period) -> DataFrame:
    """Like `build_series_usage`, plus sorted `resource_ids` and `latest_at` (latest line start).

    A single scan groups the lines both by day and by resource, so IDs are deduplicated before they
    are collected. If a series has too many resources to fit in one array, use
    `usage.series_resources`.
    """
    daily_keys = [*SERIES_KEY, "day", "sku"]
    days_and_resources = (
        with_time_slots(filter_to_period(lines, period))
        .groupingSets(
            [daily_keys, [*SERIES_KEY, "resource_id"]], *daily_keys, "resource_id"
        )
        .agg(*_day_aggregates(lines), F.max("started_at").alias("latest_at"))
        .repartition(*SERIES_KEY)
    )
    latest_at = F.max("latest_at").alias("latest_at")
    daily = aggregate_daily_usage(
        days_and_resources, [*SERIES_KEY, "resource_id"], latest_at
    )
    resource_ids = sort_array(collect_list("resource_id")).alias("resource_ids")
    return with_hourly_vector(
        collect_daily_history(daily, SERIES_KEY, latest_at, resource_ids), period
    )


def with_hourly_vector(history: DataFrame, period: Period) -> DataFrame:
    """Like `slice_history_by_period`, for histories already filtered to the period."""
    return history.withColumns(
        {"sku": array_max("days.sku"), "hours": hourly_vector(period)}
    )


def hourly_vector(period: Period) -> Column:
    """Return a history's hourly ticks for the period in time order, with 0 for unbilled hours."""
    return flatten(
        transform_days(period, lambda day: day["hours"], zeros(HOURS_PER_DAY))
    )


def transform_days(
    period: Period, value_fn: Callable[[Column], Column], default: Column
) -> Column:
    """Map `value_fn` over a history's days in period order, using `default` for unbilled days."""
    period_days = sequence(lit(period.first_day), lit(period.end_day - 1))
    return evaluate_once(
        map_from_arrays("days.day", transform("days", lambda day: value_fn(day))),
        lambda by_day: transform(
            period_days, lambda day_number: coalesce(by_day[day_number], default)
        ),
    )


def _day_aggregates(lines: DataFrame) -> list[Column]:
    hours = sum_by_hour("if(hour = {hour}, ticks, 0)", _is_ansi_enabled(lines))
    return [expr("bit_or(shiftleft(1, hour)) AS billed"), hours.alias("hours")]


def _is_ansi_enabled(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.ansi.enabled") == "true"


def _days_between(first_day: Column | int, end_day: Column | int) -> Column:
    return F.filter(
        "days", lambda day: (day["day"] >= first_day) & (day["day"] < end_day)
    )
