"""Estimate series growth and survival from billing history to inform long-term purchases.

The *lifetime* of a series runs from its first through its last day with usage. Input lines must
include usage billed as reserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, least, lit

from baseload.functions.dates import epoch_day, hour_of_period
from baseload.functions.economics import HOURS_PER_QUARTER
from baseload.functions.vectors import at_least_zero, int_array
from baseload.operators.joins import join_null_safe
from baseload.operators.lines import SERIES_KEY, deduplicate_lines, filter_to_period
from baseload.parameters import HOURS_PER_DAY, Period, require_positive
from baseload.sources.scratch import measured

MIN_LIFETIME_DAYS = 182
INACTIVITY_DAYS = 28


def compute_series_lifetimes(
    history: DataFrame, history_period: Period, min_days: int = MIN_LIFETIME_DAYS
) -> DataFrame:
    """Return `first_day`, `last_day` and daily `growth` for series lasting at least `min_days`.

    Growth is the least-squares slope of the daily units, divided by the greater of their mean and
    the last fitted value. Days without usage contribute nothing to the sums, so no rows are
    generated for them. The sums are exact, so constant usage has a growth of exactly 0.
    """
    lines = deduplicate_lines(
        filter_to_period(history, history_period), *SERIES_KEY, "started_at", "amount"
    )
    return (
        lines.groupBy(*SERIES_KEY, epoch_day(col("started_at")).alias("day"))
        .agg(F.sum("amount").alias("units"))
        .where("units > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("units").alias("total"),
            expr("sum(units * day) AS moment"),
        )
        .where(col("last_day") - col("first_day") + 1 >= max(min_days, 2))
        .selectExpr(
            "*",
            "double(last_day - first_day + 1) AS n",
            "6 * double(2 * moment - (first_day + last_day) * total) / (n * (n * n - 1)) AS slope",
            "slope / (double(total) / n + greatest(slope, 0) * (n - 1) / 2) AS growth",
        )
        .select(*SERIES_KEY, "first_day", "last_day", "growth")
    )


def estimate_daily_hazard_rate(
    lifetimes: DataFrame, cutoff_day: int, min_days: int = MIN_LIFETIME_DAYS
) -> float:
    """Divide the number of series that ended before `cutoff_day` by the days at risk until then."""
    last_day_at_risk = least(col("last_day"), lit(cutoff_day - 1))
    ended_count, days_at_risk = lifetimes.agg(
        count_if(col("last_day") < cutoff_day),
        F.sum(at_least_zero(last_day_at_risk - col("first_day") + 1 - (min_days - 1))),
    ).first()
    return ended_count / days_at_risk if days_at_risk else 0.0


def demand_outlook(
    history: DataFrame,
    history_period: Period,
    lines: DataFrame,
    period: Period,
    quarters: int = 24,
) -> DataFrame:
    """Project `growth_factor` and `survival` per future quarter for each series in the period.

    Both are evaluated at mid-quarter. A series without a long enough lifetime in `history` has
    zero growth. A series counts as ended only if it has no usage in the last `INACTIVITY_DAYS` of
    `history_period`.
    """
    require_positive("quarters", quarters)
    lifetimes = measured(compute_series_lifetimes(history, history_period))
    hazard = estimate_daily_hazard_rate(
        lifetimes, history_period.end_day - INACTIVITY_DAYS
    )
    quarter = col("quarter")
    growth = coalesce("growth", lit(0.0))
    days_ahead = (quarter + 0.5) * (HOURS_PER_QUARTER / HOURS_PER_DAY)
    current_series = filter_to_period(lines, period).select(*SERIES_KEY).distinct()
    return (
        join_null_safe(current_series, lifetimes, SERIES_KEY, "left")
        .withColumn("quarter", explode(int_array(range(quarters))))
        .select(
            *SERIES_KEY,
            quarter,
            hour_of_period(period.following(), quarter * HOURS_PER_QUARTER).alias(
                "quarter_start"
            ),
            growth.alias("growth"),
            lit(hazard).alias("hazard"),
            at_least_zero(1 + growth * days_ahead).alias("growth_factor"),
            F.pow(lit(1 - hazard), days_ahead).alias("survival"),
        )
    )
