"""Backtest the savings of recommended purchases and build a purchase plan from the best ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lead,
    lit,
    posexplode_outer,
    row_number,
    stack,
    when,
)

from baseload.functions import economics
from baseload.functions.dates import hour_of_period
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    WIDE_TICKS_TYPE,
    at_least_zero,
    covered_units,
    integer_divide,
    to_ticks,
    to_units,
)
from baseload.operators import recommend, series
from baseload.operators.lines import SERIES_KEY
from baseload.operators.ordering import explode_range, with_run_id
from baseload.parameters import DEFAULT_BLOCK_SIZE, Period
from baseload.schemas import TOTAL_UNITS


def backtest_purchases(
    usage: DataFrame, offers: DataFrame, period: Period, block_size: int
) -> DataFrame:
    """Compute covered units and savings for each purchase of at least one block."""
    committed = col("committed")
    covered = col("covered_units")
    return (
        recommend.size_purchases(usage, offers, period.hours, block_size)
        .where(col("blocks") > 0)
        .withColumn("committed", col("blocks") * block_size)
        .withColumn("covered_units", covered_units(col("hours"), committed))
        .withColumns(
            {
                "saving": economics.saving(covered, committed, period.hours),
                "upfront_total": committed * col("upfrontfee"),
            }
        )
    )


def recommendation_savings(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Backtest each purchase over the period and compute the days to pay back its upfront fee."""
    committed = col("committed")
    covered = col("covered_units")
    unit_hours = committed * period.hours
    cash_saved = economics.avoided_cost(covered) - unit_hours * col(
        "adjustedpriceperunit"
    )
    payback_days = when(cash_saved > 0, period.days * col("upfront_total") / cash_saved)
    usage = series.build_series_usage(lines, period)
    return backtest_purchases(usage, offers, period, block_size).select(
        *SERIES_KEY,
        "ratecode",
        "blocks",
        covered,
        (unit_hours - covered).cast(TOTAL_UNITS).alias("idle_units"),
        economics.commitment_cost(committed, period.hours).alias("commitment_cost"),
        "saving",
        "upfront_total",
        payback_days.alias("payback_days"),
    )


def select_best_purchases(
    usage: DataFrame, offers: DataFrame, period: Period, block_size: int
) -> DataFrame:
    """Select the highest-saving backtested purchase per series; break ties by lowest ratecode."""
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("saving"), "ratecode")
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        backtest_purchases(usage, offers, period, block_size)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "alternatives": count("*").over(series_window) - 1,
                "runner_up_saving": lead("saving").over(rank_window),
            }
        )
        .where(col("place") == 1)
    )


def best_offer_plan(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Build the purchase plan: the best offer per series, with the runner-up's savings."""
    return select_best_purchases(
        series.build_series_usage(lines, period), offers, period, block_size
    ).select(
        *SERIES_KEY,
        "ratecode",
        "leaseterm",
        "blocks",
        "upfront_total",
        "saving",
        "alternatives",
        "runner_up_saving",
    )


def idle_spells(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Find runs of consecutive hours in which a planned purchase would be underutilized."""
    used_ticks = at_least_zero(col("ticks"))
    idle_hours = (
        select_best_purchases(
            series.build_series_usage(lines, period), offers, period, block_size
        )
        .select(
            *SERIES_KEY, "committed", posexplode_outer("hours").alias("offset", "ticks")
        )
        .select(
            *SERIES_KEY,
            "offset",
            used_ticks.alias("used"),
            to_ticks(col("committed")).alias("held"),
        )
        .where(col("used") < col("held"))
    )
    return (
        with_run_id(idle_hours, SERIES_KEY, "offset")
        .groupBy(*SERIES_KEY, "run_id")
        .agg(
            hour_of_period(period, F.min("offset")).alias("spell_start"),
            count("*").alias("spell_hours"),
            to_units(F.sum((col("held") - col("used")).cast(WIDE_TICKS_TYPE))).alias(
                "idle_units"
            ),
            to_units(F.min("used")).alias("min_units"),
        )
        .drop("run_id")
    )


def compute_block_runs(
    usage: DataFrame, passthrough_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Split each series into blocks up to its peak and merge equally used adjacent ones into runs.

    Returns `first_block`, `last_block`, and the per-block `full_hours` and `used_units`. A series
    has at most two runs for each hour of its vector, regardless of its peak.
    """
    block_ticks = block_size * TICKS_PER_UNIT
    ticks = col("ticks")
    top_block = col("top_block")
    # Each hour fully uses all blocks below its top block, which may be only partially used.
    top_block_stats = (
        usage.select(
            *SERIES_KEY, *passthrough_cols, explode_outer("hours").alias("ticks")
        )
        .where(ticks > 0)
        .groupBy(
            *SERIES_KEY,
            *passthrough_cols,
            (integer_divide(ticks - 1, block_ticks) + 1).alias("top_block"),
        )
        .agg(
            count("*").alias("ending"),
            count_if(ticks % block_ticks == 0).alias("filling"),
            F.sum((ticks - 1) % block_ticks + 1).alias("ticks_in_top"),
        )
    )
    descending_window = Window.partitionBy(*SERIES_KEY).orderBy(top_block.desc())
    cumulative_stats = top_block_stats.withColumns(
        {
            "reaching": F.sum("ending").over(descending_window),
            "next_top": lead("top_block", 1, 0).over(descending_window),
        }
    )
    hours_at_or_above = col("reaching")
    hours_above = hours_at_or_above - col("ending")
    lower_run = (
        col("next_top") + 1,
        top_block - 1,
        hours_at_or_above,
        hours_at_or_above * block_ticks,
    )
    top_run = (
        top_block,
        top_block,
        hours_above + col("filling"),
        hours_above * block_ticks + col("ticks_in_top"),
    )
    runs = stack(lit(2), *lower_run, *top_run).alias(
        "first_block", "last_block", "full_hours", "used_units"
    )
    return (
        cumulative_stats.select(*SERIES_KEY, *passthrough_cols, runs)
        .where(col("first_block") <= col("last_block"))
        .withColumn("used_units", to_units(col("used_units")))
    )


def block_value_curve(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compute the marginal and cumulative saving or loss of each block up to the series' peak."""
    first_block = col("first_block")
    block_no = col("block_no")
    used_units = col("used_units")
    run_units = (used_units * (col("last_block") - first_block + 1)).cast(TOTAL_UNITS)
    ascending_window = Window.partitionBy(*SERIES_KEY).orderBy(first_block)
    runs = compute_block_runs(
        series.build_series_usage(lines, period), ["sku"], block_size
    ).withColumn("units_below", F.sum(run_units).over(ascending_window) - run_units)
    priced_runs = recommend.filter_fully_priced(
        recommend.with_offers(runs, offers)
    ).select(
        *runs.columns,
        "ratecode",
        "leaseterm",
        "ondemandhourlycost",
        "reservedinstancecost",
    )
    cumulative_units = col("units_below") + used_units * (block_no - first_block + 1)
    return explode_range(priced_runs, "first_block", "last_block", "block_no").select(
        *SERIES_KEY,
        "ratecode",
        block_no,
        "full_hours",
        used_units,
        economics.saving(used_units, block_size, period.hours).alias("block_saving"),
        economics.saving(cumulative_units, block_no * block_size, period.hours).alias(
            "total_saving"
        ),
    )
