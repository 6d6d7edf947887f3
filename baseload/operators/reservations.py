"""Utilization, cost and top-up analysis for existing reservations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
    raise_error,
    sequence,
    transform,
    try_divide,
    try_multiply,
    when,
    zip_with,
)

from baseload.functions import dates
from baseload.functions.economics import whole_blocks
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    TICK_OVERFLOW_MESSAGE,
    WIDE_TICKS_TYPE,
    at_least_zero,
    sum_by_hour,
    to_units,
    total_units,
    zeros,
)
from baseload.operators import recommend, series
from baseload.operators.joins import join_lookup, join_null_safe
from baseload.operators.lines import SERIES_KEY, filter_to_period, total
from baseload.operators.ordering import with_run_id
from baseload.operators.pooling import POOL_KEY, with_payer
from baseload.parameters import (
    DEFAULT_BLOCK_SIZE,
    HOURS_PER_DAY,
    Period,
    require_positive,
)
from baseload.schemas import TOTAL_UNITS

MIN_ALERT_HOURS = 6

# SQL predicate on an `explode_active_days` row: the reservation is active in {hour} of that day.
IS_ACTIVE = f"day * {HOURS_PER_DAY} + {{hour}} BETWEEN first_hour AND last_hour"


def filter_effective_reservations(reservations: DataFrame) -> DataFrame:
    """Keep reservations with positive units and duration; rename columns to the series key."""
    return reservations.where(
        (col("units") > 0) & (col("end_at") > col("start_at"))
    ).withColumnsRenamed(
        {"product_region": "region", "product_usagetype": "usage_type"}
    )


def with_active_hours(reservations: DataFrame) -> DataFrame:
    """Add each reservation's active range as the epoch hours `first_hour` and `last_hour`.

    An hour is active if it starts within the term. Reservations with no active hours are dropped.
    """
    first_hour = dates.epoch_hour(dates.inclusive_end(col("start_at"))) + 1
    last_hour = dates.epoch_hour(dates.inclusive_end(col("end_at")))
    return (
        filter_effective_reservations(reservations)
        .withColumns({"first_hour": first_hour, "last_hour": last_hour})
        .where("first_hour <= last_hour")
    )


def explode_active_days(reservations: DataFrame, period: Period) -> DataFrame:
    """Return one row per reservation and active `day` in the period, with its units in `ticks`."""
    first_day = greatest(
        floor(col("first_hour") / HOURS_PER_DAY), lit(period.first_day)
    )
    last_day = least(floor(col("last_hour") / HOURS_PER_DAY), lit(period.end_day - 1))
    ticks = coalesce(
        try_multiply("units", lit(TICKS_PER_UNIT)), raise_error(TICK_OVERFLOW_MESSAGE)
    )
    return (
        with_active_hours(reservations)
        .where(first_day <= last_day)
        .withColumn(
            "day", explode(sequence(first_day.cast("int"), last_day.cast("int")))
        )
        .withColumn("ticks", ticks)
    )


def aggregate_daily_reserved_capacity(
    reservations: DataFrame, period: Period, *extra_aggs: Column
) -> DataFrame:
    """Sum reserved ticks into an hourly `held` vector per series and active `day`."""
    reserved_ticks = sum_by_hour(f"if({IS_ACTIVE}, ticks, 0)").alias("held")
    return (
        explode_active_days(reservations, period)
        .groupBy(*SERIES_KEY, "day")
        .agg(reserved_ticks, *extra_aggs)
    )


def get_reserved_series_usage(
    lines: DataFrame, reservations: DataFrame, period: Period
) -> DataFrame:
    """Return the period's daily usage for series with a reservation overlapping the period.

    If those series are few enough to broadcast, Spark filters out other lines before aggregating.
    """
    start_ts = dates.timestamp_literal(period.start)
    end_ts = dates.timestamp_literal(period.end)
    overlapping = filter_effective_reservations(reservations).where(
        (col("start_at") < end_ts) & (col("end_at") > start_ts)
    )
    daily_usage = series.daily_usage(filter_to_period(lines, period))
    return daily_usage.join(
        overlapping.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )


def with_demand(reserved_capacity: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Add hourly `demand` to reserved capacity. Expects one usage row per series and day."""
    demand = coalesce(transform("hours", at_least_zero), zeros(HOURS_PER_DAY))
    join_keys = [*SERIES_KEY, "day"]
    joined = join_null_safe(reserved_capacity, daily_usage, join_keys, "left")
    return joined.select(*join_keys, "held", demand.alias("demand"))


def reservation_utilization(
    lines: DataFrame, reservations: DataFrame, period: Period
) -> DataFrame:
    """Compute reservation utilization and demand coverage per series and day.

    `lines` must include the usage that is billed as reserved.
    """
    daily_usage = series.aggregate_daily_usage(
        get_reserved_series_usage(lines, reservations, period)
    )
    used_by_hour = zip_with(
        "held", "demand", lambda reserved, demand: least(reserved, demand)
    )
    used_units = col("used_units").cast("double")
    return (
        with_demand(
            aggregate_daily_reserved_capacity(reservations, period), daily_usage
        )
        .select(
            *SERIES_KEY,
            date_from_unix_date("day").alias("usage_date"),
            total_units(col("held")).cast("long").alias("held_units"),
            total_units(col("demand")).alias("demand_units"),
            total_units(used_by_hour).alias("used_units"),
        )
        .withColumns(
            {
                "utilization": used_units / col("held_units"),
                "coverage": try_divide(used_units, col("demand_units").cast("double")),
            }
        )
    )


def reservation_sharing_potential(
    lines: DataFrame, reservations: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """For each pool with idle reservations, compute the idle units other accounts could have used.

    These `shareable_units` should be used before buying new reservations. `lines` must include
    the usage that is billed as reserved.
    """
    daily_usage = series.aggregate_daily_usage(
        series.daily_usage(filter_to_period(lines, period))
    )
    joined = join_null_safe(
        aggregate_daily_reserved_capacity(reservations, period),
        daily_usage,
        [*SERIES_KEY, "day"],
        "full",
    )
    surplus_sql = "(coalesce(held[{hour}], 0) - greatest(hours[{hour}], 0))"
    return (
        with_payer(joined, accounts)
        .groupBy(*POOL_KEY, "day")
        .agg(
            sum_by_hour(f"greatest({surplus_sql}, 0)").alias("idle"),
            sum_by_hour(f"greatest(-{surplus_sql}, 0)").alias("uncovered"),
        )
        .selectExpr(*POOL_KEY, "inline(arrays_zip(idle, uncovered))")
        .withColumn("shareable", least("idle", "uncovered"))
        .groupBy(*POOL_KEY)
        .agg(
            *(
                to_units(F.sum(col(name).cast(WIDE_TICKS_TYPE))).alias(f"{name}_units")
                for name in ("idle", "uncovered", "shareable")
            )
        )
        .where("idle_units > 0")
    )


def idle_alerts(
    reserved_capacity: DataFrame,
    daily_usage: DataFrame,
    min_hours: int = MIN_ALERT_HOURS,
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with demand below reserved capacity."""
    idle_ticks = zip_with("held", "demand", lambda reserved, demand: reserved - demand)
    idle_hours = (
        with_demand(reserved_capacity, daily_usage)
        .repartition(*SERIES_KEY)
        .select(*SERIES_KEY, "day", posexplode(idle_ticks).alias("hour", "idle"))
        .where(col("idle") > 0)
        .withColumn("hour", col("day") * HOURS_PER_DAY + col("hour"))
    )
    return (
        with_run_id(idle_hours, SERIES_KEY, "hour")
        .groupBy(*SERIES_KEY, "run_id")
        .agg(
            dates.epoch_hour_to_timestamp(F.min("hour")).alias("alert_start"),
            count("*").alias("alert_hours"),
            to_units(F.sum(col("idle").cast(WIDE_TICKS_TYPE))).alias("idle_units"),
        )
        .where(col("alert_hours") >= min_hours)
        .drop("run_id")
    )


def reservation_topup(
    lines: DataFrame,
    offers: DataFrame,
    reservations: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute the blocks to buy at period end, net of reservations lasting through the next period.

    `lines` must include the usage that is billed as reserved.
    """
    period_end = dates.timestamp_literal(period.end)
    covers_next_period = col("end_at") >= dates.timestamp_literal(
        period.following().end
    )
    reserved_units = (
        filter_effective_reservations(reservations)
        .where((col("start_at") <= period_end) & (col("end_at") > period_end))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(when(covers_next_period, col("units"))).alias("lasting_units"),
            F.sum(when(~covers_next_period, col("units"))).alias("expiring_units"),
        )
    )
    shortfall = at_least_zero(col("level") - col("lasting_units"))
    return (
        recommend.recommended_blocks(lines, offers, period, block_size)
        .join(reserved_units, list(SERIES_KEY), "left")
        .fillna(0, ["lasting_units", "expiring_units"])
        .select(
            *SERIES_KEY,
            "ratecode",
            col("blocks").alias("target_blocks"),
            "lasting_units",
            "expiring_units",
            whole_blocks(shortfall, block_size).alias("buy_blocks"),
        )
    )


def reservation_amortization(reservations: DataFrame) -> DataFrame:
    """Compute cash and amortized reservation fees per account and calendar month."""
    start = col("start_at")
    end = col("end_at")
    month = col("cost_month")
    first_month = dates.month_start(start)
    last_month_offset = months_between(
        dates.month_start(dates.inclusive_end(end)), first_month
    )
    active_seconds = dates.seconds_between(
        greatest(start, month.cast("timestamp_ntz")),
        least(end, add_months(month, 1).cast("timestamp_ntz")),
    ).cast("double")
    term_fraction = active_seconds / dates.seconds_between(start, end).cast("double")
    upfront, hourly_fee = (
        coalesce(fee, lit(0)) for fee in ("upfront_paid", "hourly_fee")
    )
    return (
        filter_effective_reservations(reservations)
        .withColumn(
            "month_no", explode(sequence(lit(0), last_month_offset.cast("int")))
        )
        .withColumn("cost_month", add_months(first_month, "month_no"))
        .groupBy("account_id", "cost_month")
        .agg(
            count("*").alias("reservation_count"),
            F.sum(when(col("month_no") == 0, upfront).otherwise(0)).alias(
                "upfront_cash"
            ),
            F.sum(upfront * term_fraction).alias("amortized_upfront"),
            F.sum(hourly_fee * (active_seconds / dates.SECONDS_PER_HOUR)).alias(
                "recurring_cost"
            ),
        )
    )


def reservation_free_windows(
    lines: DataFrame, reservations: DataFrame, span: Period, window_days: int = 30
) -> DataFrame:
    """Find each account's latest window within the span that overlaps no reservation.

    On-demand usage reflects total demand only in such a window.
    """
    require_positive("window_days", window_days)
    last_start = span.end_day - window_days
    first_excluded = col("first")
    start = col("start")

    def count_free_starts(
        excluded_through: Column, next_excluded: Column | int
    ) -> Column:
        first_free = greatest(excluded_through + 1, lit(span.first_day))
        return at_least_zero(next_excluded - first_free)

    # Each reservation excludes a range of start days; count the gaps around those ranges.
    account_window = Window.partitionBy("account_id").orderBy(first_excluded)
    preceding_rows = account_window.rowsBetween(Window.unboundedPreceding, -1)
    account_gaps = (
        filter_effective_reservations(reservations)
        .withColumn("first", dates.epoch_day(col("start_at")) - (window_days - 1))
        .where(first_excluded <= last_start)
        .groupBy("account_id", first_excluded)
        .agg(F.max(dates.epoch_day(dates.inclusive_end(col("end_at")))).alias("last"))
        .withColumn(
            "free_before",
            count_free_starts(F.max("last").over(preceding_rows), first_excluded),
        )
        .groupBy("account_id")
        .agg(
            F.sum("free_before").alias("free_inside"),
            F.max(when(col("free_before") > 0, first_excluded - 1)).alias(
                "latest_inside"
            ),
            F.max("last").alias("last"),
        )
    )
    free_after = count_free_starts(col("last"), last_start + 1)
    in_window = col("day").between(start, start + (window_days - 1))
    return (
        lines.groupBy("account_id", dates.epoch_day(col("started_at")).alias("day"))
        .agg(total("amount").alias("units"))
        .transform(join_lookup, account_gaps, "account_id")
        .withColumn(
            "start", when(free_after > 0, last_start).otherwise(col("latest_inside"))
        )
        .groupBy(
            "account_id",
            (at_least_zero(col("free_inside")) + free_after).alias("free_windows"),
            date_from_unix_date(start).alias("start_date"),
            date_from_unix_date(start + window_days).alias("end_date"),
        )
        .agg(
            F.sum(when(in_window, col("units")).when(~in_window, 0))
            .cast(TOTAL_UNITS)
            .alias("total_units")
        )
    )
