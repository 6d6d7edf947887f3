"""Analyze how sensitive recommendations are to periods, prices, and excluded days or resources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    transform,
    when,
    zip_with,
)

from baseload.functions.economics import (
    HOURS_PER_YEAR,
    breakeven_capacity,
    saving,
    whole_blocks,
)
from baseload.functions.vectors import (
    at_least_zero,
    covered_units,
    int_array,
    evaluate_once,
    integer_divide,
    total_units,
    twice_median,
    zeros,
)
from baseload.operators import recommend, series
from baseload.operators.joins import join_salted
from baseload.operators.lines import SERIES_KEY, filter_to_period
from baseload.operators.savings import select_best_purchases
from baseload.parameters import (
    DAYS_PER_WEEK,
    DEFAULT_BLOCK_SIZE,
    HOURS_PER_DAY,
    Period,
    require_positive,
)
from baseload.sources.scratch import materialize

WINDOW_LENGTHS = (1, 7, 14, 30, 60)
PRICE_PERCENTS = (50, 70, 85, 100, 115)
BLOCK_SIZES = (1, 10, 100, 1000)
OUTLIER_NEIGHBOUR_DAYS = 3
WINDOWS_PER_CHUNK = 60


def window_length_sensitivity(
    lines: DataFrame,
    offers: DataFrame,
    end: date,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute recommendations for lookback windows of several lengths, in days, ending on `end`."""
    longest_period = Period.ending(end, max(lengths))
    window_days = col("window_days")
    window_hours = window_days * HOURS_PER_DAY
    history = series.build_period_history(lines, longest_period)
    windows = history.withColumn("window_days", explode(int_array(lengths)))
    usage = series.slice_history_by_windows(
        windows, longest_period.end_day - window_days, lit(longest_period.end_day)
    ).withColumn(
        "average_units", total_units(col("hours")).cast("double") / window_hours
    )
    return recommend.size_purchases(usage, offers, window_hours, block_size).select(
        window_days, *SERIES_KEY, "ratecode", "level", "blocks", "average_units"
    )


def rolling_recommendation(
    lines: DataFrame,
    offers: DataFrame,
    span: Period,
    window_days: int = 30,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute the recommendation and its day-over-day change for each rolling window in the span.

    Daily usage is collected per chunk of windows, so row size does not grow with the span. Offers
    are joined per SKU before the windows are exploded, to avoid shuffling per-window vectors.
    """
    require_positive("window_days", window_days)
    first_end = span.first_day + window_days
    end_day = col("end_day")
    chunk_id = col("stretch")
    chunk_id_bounds = (
        floor((col("day") + (offset - first_end)) / WINDOWS_PER_CHUNK).cast("int")
        for offset in (1, window_days)
    )
    chunked_days = (
        series.billed_days(filter_to_period(lines, span))
        .withColumn("stretch", explode(sequence(*chunk_id_bounds)))
        .where(chunk_id >= 0)
    )
    chunk_start = first_end + chunk_id * WINDOWS_PER_CHUNK
    histories = series.collect_daily_history(chunked_days, [*SERIES_KEY, "stretch"])
    sku_histories = histories.withColumn("sku", explode(array_distinct("days.sku")))
    windows = (
        recommend.with_offers(sku_histories, offers)
        .select(
            *SERIES_KEY,
            "stretch",
            "days",
            "ratecode",
            "breakevenpercentage",
            expr("sku AS own"),
        )
        .withColumn(
            "end_day",
            explode(sequence(chunk_start, chunk_start + (WINDOWS_PER_CHUNK - 1))),
        )
        .where(end_day <= span.end_day)
    )
    sorted_usage = sort_array("hours")
    window_hours = window_days * HOURS_PER_DAY
    previous_day_window = (
        Window.partitionBy(*SERIES_KEY, "ratecode")
        .orderBy(end_day)
        .rangeBetween(-1, -1)
    )
    return (
        series.slice_history_by_windows(windows, end_day - window_days, end_day)
        .where("sku <=> own")
        .withColumn(
            "level",
            breakeven_capacity(sorted_usage, col("breakevenpercentage"), window_hours),
        )
        .withColumn("blocks", whole_blocks(col("level"), block_size))
        .select(
            date_from_unix_date(end_day).alias("end_date"),
            *SERIES_KEY,
            "ratecode",
            "level",
            "blocks",
            (col("blocks") - F.max("blocks").over(previous_day_window)).alias(
                "block_change"
            ),
        )
    )


def get_usage_with_next_period(lines: DataFrame, period: Period) -> DataFrame:
    """Return the period's series usage, with the next period's hourly vector as `later_hours`."""
    next_period = period.following()
    usage = series.slice_history_by_period(
        series.build_period_history(lines, period.spanning(next_period)), period
    )
    return usage.withColumn("later_hours", series.hourly_vector(next_period))


def next_period_saving(blocks_col: str, block_size: int, period: Period) -> Column:
    """Compute the savings on `later_hours` from reserving the number of blocks in `blocks_col`."""
    committed = col(blocks_col) * block_size
    return saving(covered_units(col("later_hours"), committed), committed, period.hours)


def recommendation_backtest(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Backtest each recommendation on the next period and compare it with the hindsight optimum."""
    usage = get_usage_with_next_period(lines, period).withColumn(
        "later_hours", sort_array("later_hours")
    )
    blocks = col("blocks")
    later_hours = col("later_hours")
    hindsight_level = breakeven_capacity(
        later_hours, col("breakevenpercentage"), period.hours
    )
    return (
        recommend.filter_fully_priced(
            recommend.size_purchases(usage, offers, period.hours, block_size)
        )
        .withColumn("hindsight_blocks", whole_blocks(hindsight_level, block_size))
        .select(
            *SERIES_KEY,
            "ratecode",
            blocks,
            covered_units(later_hours, blocks * block_size).alias("covered_units"),
            next_period_saving("blocks", block_size, period).alias("realized_saving"),
            "hindsight_blocks",
            next_period_saving("hindsight_blocks", block_size, period).alias(
                "hindsight_saving"
            ),
        )
    )


def price_sensitivity(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    percents: Sequence[int] = PRICE_PERCENTS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute recommended blocks at each given percentage of the current on-demand price."""
    breakeven = col("breakevenpercentage") / (col("price_percent") / 100)
    return (
        recommend.filter_fully_priced(
            recommend.size_purchases_for_period(lines, offers, period, block_size)
        )
        .withColumn("price_percent", explode(int_array(percents)))
        .select(
            *SERIES_KEY,
            "ratecode",
            "price_percent",
            breakeven.alias("breakeven"),
            breakeven_capacity(col("ascending"), breakeven, period.hours).alias(
                "level"
            ),
        )
        .withColumn("blocks", whole_blocks(col("level"), block_size))
    )


def billed_price_recommendation(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compare recommended blocks at each series' effective billed price and at list price.

    An on-demand discount raises the break-even point, so sizing by list price would overcommit.
    """
    is_priced = "amount > 0 AND cost IS NOT NULL"
    usage = series.build_series_usage_with_sums(
        lines,
        period,
        paid=f"if({is_priced}, cost, null)",
        units=f"if({is_priced}, amount, null)",
    ).selectExpr(
        *SERIES_KEY, "sku", "hours", "double(paid) / double(units) AS billed_price"
    )
    term_price = col("leaseterm") * HOURS_PER_YEAR * col("billed_price")
    breakeven = when(term_price > 0, col("reservedinstancecost") / term_price)
    level = breakeven_capacity(col("ascending"), breakeven, period.hours)
    purchases = recommend.size_purchases(
        materialize(usage), offers, period.hours, block_size
    )
    return recommend.filter_fully_priced(purchases).select(
        *SERIES_KEY,
        "ratecode",
        col("ondemandhourlycost").alias("list_price"),
        "blocks",
        "billed_price",
        breakeven.alias("billed_breakeven"),
        whole_blocks(level, block_size).alias("billed_blocks"),
    )


def block_size_sensitivity(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    sizes: Sequence[int] = BLOCK_SIZES,
) -> DataFrame:
    """Compute purchases and savings per block size to show the cost of rounding to whole blocks."""
    for size in sizes:
        require_positive("block size", size)
    committed = col("blocks") * col("block_size")
    covered = covered_units(col("ascending"), committed)
    return (
        recommend.filter_fully_priced(
            recommend.size_purchases_for_period(lines, offers, period)
        )
        .withColumn("block_size", explode(int_array(sizes)))
        .withColumn("blocks", whole_blocks(col("level"), col("block_size")))
        .select(
            *SERIES_KEY,
            "ratecode",
            "block_size",
            "level",
            "blocks",
            saving(covered, committed, period.hours).alias("saving"),
        )
    )


def outlier_day_recommendation(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Recommend blocks excluding days above twice or below half their centered 7-day median."""
    day_totals = series.transform_days(
        period, lambda day: at_least_zero(total_units(day["hours"])), lit(0)
    )

    def slice_inlier_days(hours: Column) -> Column:
        return transform(
            "usual_days",
            lambda day: F.slice(hours, day * HOURS_PER_DAY + 1, HOURS_PER_DAY),
        )

    usage = (
        series.build_series_usage(lines, period)
        .withColumn(
            "usual_days",
            evaluate_once(
                day_totals, lambda totals: _non_outlier_days(totals, period.days)
            ),
        )
        .withColumn(
            "clean", sort_array(flatten(evaluate_once(col("hours"), slice_inlier_days)))
        )
    )
    clean_hours = F.size("clean")
    clean_level = breakeven_capacity(
        col("clean"), col("breakevenpercentage"), clean_hours
    )
    return (
        recommend.size_purchases(usage, offers, period.hours, block_size)
        .select(
            *SERIES_KEY,
            "ratecode",
            "blocks",
            (period.days - integer_divide(clean_hours, HOURS_PER_DAY))
            .cast("int")
            .alias("outlier_days"),
            clean_level.alias("clean_level"),
        )
        .withColumn("clean_blocks", whole_blocks(col("clean_level"), block_size))
    )


def resource_loss_impact(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute a leave-one-out recommendation for each resource of a series in the purchase plan.

    Line items are scanned once and aggregated by resource. Series totals are rolled up from those
    aggregates, then each resource's daily usage is subtracted from its series.
    """
    resources = materialize(
        series.build_period_history(lines, period, [*SERIES_KEY, "resource_id"])
    )
    usage = series.with_hourly_vector(
        series.combine_histories(resources, SERIES_KEY), period
    ).withColumn(
        "series_days",
        series.transform_days(period, lambda day: day["hours"], zeros(HOURS_PER_DAY)),
    )
    plan = select_best_purchases(usage, offers, period, block_size).select(
        *SERIES_KEY, "blocks", "breakevenpercentage", "series_days"
    )

    def subtract_resource(series_usage: Column, resource_usage: Column) -> Column:
        difference = zip_with(
            resource_usage,
            series_usage,
            lambda ticks, total: at_least_zero(total - ticks),
        )
        return coalesce(difference, series_usage)

    resource_days = series.transform_days(period, lambda day: day["hours"], lit(None))
    remaining = sort_array(
        flatten(zip_with("series_days", resource_days, subtract_resource))
    )
    level = breakeven_capacity(remaining, col("breakevenpercentage"), period.hours)
    return (
        join_salted(
            resources.where("resource_id IS NOT NULL"), plan, SERIES_KEY, "resource_id"
        )
        .select(*SERIES_KEY, "resource_id", "blocks", level.alias("level_without"))
        .withColumn("blocks_without", whole_blocks(col("level_without"), block_size))
    )


def purchase_ladder(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    purchase_dates: Sequence[date],
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Stagger purchases: on each date, buy half the gap to the preceding week's recommendation.

    The series and their offers are determined by `period`.
    """
    weeks = [Period.ending(day, DAYS_PER_WEEK) for day in sorted(purchase_dates)]
    span = period.spanning(weeks[0]).spanning(weeks[-1])
    week_hours = weeks[0].hours
    starts = [(week.first_day - span.first_day) * HOURS_PER_DAY + 1 for week in weeks]
    sorted_weeks = [
        sort_array(F.slice("span_hours", start, week_hours)) for start in starts
    ]
    usage = (
        series.slice_history_by_period(series.build_period_history(lines, span), period)
        .withColumn("span_hours", series.hourly_vector(span))
        .select(*SERIES_KEY, "sku", array(*sorted_weeks).alias("weeks"))
    )

    def compute_target_blocks(week_usage: Column) -> Column:
        level = breakeven_capacity(week_usage, col("breakevenpercentage"), week_hours)
        return whole_blocks(level, block_size)

    def apply_purchase(holdings: Column, target_blocks: Column) -> Column:
        current_blocks = element_at(holdings, -1)
        return array_append(
            holdings,
            current_blocks
            + integer_divide(at_least_zero(target_blocks - current_blocks) + 1, 2),
        )

    step, holdings = col("step"), col("holdings")
    return (
        recommend.filter_fully_priced(recommend.with_offers(usage, offers))
        .withColumn("targets", transform("weeks", compute_target_blocks))
        .withColumn(
            "holdings",
            aggregate("targets", lit([0]).cast("array<long>"), apply_purchase),
        )
        .select("*", posexplode_outer("targets").alias("step", "target"))
        .select(
            *SERIES_KEY,
            "ratecode",
            lit([week.end for week in weeks])[step].alias("round_date"),
            col("target").alias("target_blocks"),
            (holdings[step + 1] - holdings[step]).alias("bought_blocks"),
            holdings[step + 1].alias("held_blocks"),
        )
    )


def _non_outlier_days(totals: Column, num_days: int) -> Column:
    """Return the indices of the daily totals between half and twice their rolling median."""

    def is_inlier(day: Column) -> Column:
        window_start = at_least_zero(day - OUTLIER_NEIGHBOUR_DAYS)
        window_totals = F.slice(
            totals, window_start + 1, day + OUTLIER_NEIGHBOUR_DAYS + 1 - window_start
        )
        upper_bound = evaluate_once(sort_array(window_totals), twice_median)
        return evaluate_once(
            upper_bound,
            lambda bound: (totals[day] <= bound) & (totals[day] * 4 >= bound),
        )

    return F.filter(sequence(lit(0), lit(num_days - 1)), is_inlier)
