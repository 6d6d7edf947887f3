"""Organisation-wide purchasing: pooled commitments, their allocation, and finance rollups.

A *pool* is the usage of all accounts under one payer in one region and usage type. Accounts rarely
peak at the same time, so a pool supports more blocks than its accounts do individually.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    grouping,
    lag,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from baseload.functions.economics import commitment_cost
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    at_least_zero,
    covered_units,
    integer_divide,
    to_ticks,
    total_units,
)
from baseload.operators import recommend, series
from baseload.operators.joins import join_null_safe, join_salted
from baseload.parameters import DEFAULT_BLOCK_SIZE, Period
from baseload.sources.scratch import materialize

POOL_KEY = ("payer_id", "region", "usage_type")


def with_payer(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `payer_id`, falling back to `account_id` if the account is unlisted or has no payer."""
    return (
        df.join(accounts.select("account_id", "payer_account_id"), "account_id", "left")
        .withColumn("payer_id", coalesce("payer_account_id", "account_id"))
        .drop("payer_account_id")
    )


def savings_rollup(plan: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate a purchase plan by account, by payer, by region and overall."""
    scope = (
        when(grouping("account_id") == 0, "account")
        .when(grouping("payer_id") == 0, "payer")
        .when(grouping("region") == 0, "region")
        .otherwise("all")
    )
    keys = ["payer_id", "account_id", "region"]
    sum_cols = ["blocks", "upfront_total", "saving"]
    return (
        with_payer(plan, accounts)
        .groupingSets([["payer_id", "account_id"], ["payer_id"], ["region"], []], *keys)
        .agg(
            scope.alias("scope"),
            count("*").alias("series_count"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("scope", *keys, "series_count", *sum_cols)
    )


def payer_pooled_blocks(
    lines: DataFrame,
    offers: DataFrame,
    accounts: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return the blocks per pool and offer, along with the sum of per-account recommendations."""
    members = _get_member_histories(lines, accounts, period)
    account_usage = series.with_hourly_vector(members, period)
    separate_blocks = (
        recommend.size_purchases(account_usage, offers, period.hours, block_size)
        .groupBy(*POOL_KEY, "ratecode")
        .agg(F.sum("blocks").alias("separate_blocks"))
    )
    account_counts = members.groupBy(*POOL_KEY).agg(count("*").alias("account_count"))
    pools = join_null_safe(
        _aggregate_pool_usage(members, period), account_counts, POOL_KEY, "left"
    )
    pooled_blocks = recommend.size_purchases(pools, offers, period.hours, block_size)
    return join_null_safe(
        pooled_blocks, separate_blocks, [*POOL_KEY, "ratecode"], "left"
    ).select(
        *POOL_KEY,
        "ratecode",
        "sku",
        "level",
        "blocks",
        "account_count",
        at_least_zero(col("separate_blocks")).alias("separate_blocks"),
    )


def pooled_chargeback(
    lines: DataFrame,
    offers: DataFrame,
    accounts: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Charge a pooled purchase back to accounts, allocating each hour in proportion to demand."""
    members = _get_member_histories(lines, accounts, period)
    without_refunds = transform(
        "days",
        lambda day: day.withField("hours", transform(day["hours"], at_least_zero)),
    )
    demand = _aggregate_pool_usage(members.withColumn("days", without_refunds), period)
    commitments = _compute_commitments(members, offers, period, block_size)
    committed = col("committed")
    committed_ticks = to_ticks(committed)
    pools = join_null_safe(demand, commitments, POOL_KEY).select(
        *POOL_KEY,
        "ratecode",
        transform(
            "hours", lambda ticks: committed_ticks / greatest(ticks, committed_ticks)
        ).alias("served"),
        covered_units(col("hours"), committed).cast("double").alias("pool_covered"),
        "pool_cost",
    )
    covered = (
        _sum_over_hours("served", lambda ticks, share: ticks * share) / TICKS_PER_UNIT
    )
    return (
        join_salted(
            _compute_account_demands(members, period), pools, POOL_KEY, "account_id"
        )
        .withColumn("covered_units", covered)
        .select(
            *POOL_KEY,
            "ratecode",
            "account_id",
            "demand_units",
            "covered_units",
            (col("pool_cost") * col("covered_units") / col("pool_covered")).alias(
                "charge"
            ),
        )
    )


def fair_share_coverage(
    lines: DataFrame,
    offers: DataFrame,
    accounts: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Split a pooled purchase equally each hour, redistributing unused shares (max-min fairness)."""
    members = _get_member_histories(lines, accounts, period)
    commitments = materialize(_compute_commitments(members, offers, period, block_size))
    demands = _compute_account_demands(
        join_null_safe(members, commitments, POOL_KEY, "left_semi"), period
    )
    caps = _compute_fair_share_caps(demands, commitments)
    pools = join_null_safe(commitments, caps, [*POOL_KEY, "committed"])
    covered = _sum_over_hours("ceilings.ceiling", least) / TICKS_PER_UNIT
    shortfall_hours = _sum_over_hours(
        "ceilings.whole_ticks", lambda ticks, cap: (ticks > cap).cast("int")
    )
    return join_salted(demands, pools, POOL_KEY, "account_id").select(
        *POOL_KEY,
        "ratecode",
        "account_id",
        "demand_units",
        covered.alias("covered_units"),
        shortfall_hours.cast("long").alias("short_hours"),
    )


def _get_member_histories(
    lines: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return each series' history and payer, checkpointed so the billing data is scanned once."""
    return materialize(with_payer(series.build_period_history(lines, period), accounts))


def _aggregate_pool_usage(members: DataFrame, period: Period) -> DataFrame:
    return series.with_hourly_vector(
        series.combine_histories(members, POOL_KEY), period
    )


def _compute_commitments(
    members: DataFrame, offers: DataFrame, period: Period, block_size: int
) -> DataFrame:
    """Compute the committed units and their cost over the period for each pool and offer."""
    committed = col("blocks") * block_size
    return (
        recommend.size_purchases(
            _aggregate_pool_usage(members, period), offers, period.hours, block_size
        )
        .where(col("blocks") > 0)
        .select(
            *POOL_KEY,
            "ratecode",
            committed.alias("committed"),
            commitment_cost(committed, period.hours).alias("pool_cost"),
        )
    )


def _compute_account_demands(members: DataFrame, period: Period) -> DataFrame:
    """Compute hourly and total demand per pool and account, clamping negative hourly usage to 0."""
    hours = transform(series.hourly_vector(period), at_least_zero)
    return members.select(*POOL_KEY, "account_id", hours.alias("hours")).withColumn(
        "demand_units", total_units(col("hours"))
    )


def _compute_fair_share_caps(demands: DataFrame, commitments: DataFrame) -> DataFrame:
    """Compute the hourly per-account allocation caps for each pool and commitment, in time order.

    Demands are met in ascending order until one exceeds an equal share of the remaining capacity;
    the remaining accounts then split that capacity equally. Each cap is returned as a double and,
    for exact comparisons, truncated to whole ticks. Partitioning by hour distributes large pools.
    """
    commitment_sizes = commitments.groupBy(*POOL_KEY).agg(
        collect_set("committed").alias("sizes")
    )
    demand_window = Window.partitionBy(*POOL_KEY, "offset").orderBy("ticks")
    preceding_window = demand_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = demand_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = to_ticks(col("committed")) - col("met")
    num_shares = col("sharing")
    is_first_unmet_or_last = (col("previous") * num_shares <= remaining) & (
        (col("ticks") * num_shares > remaining) | (num_shares == 1)
    )
    hourly_cap = struct(
        "offset",
        (remaining / num_shares).alias("ceiling"),
        integer_divide(remaining, num_shares).alias("whole_ticks"),
    )
    return (
        join_null_safe(demands, commitment_sizes, POOL_KEY)
        .select(*POOL_KEY, "sizes", posexplode_outer("hours").alias("offset", "ticks"))
        .withColumns(
            {
                "previous": lag("ticks", default=0).over(demand_window),
                "met": at_least_zero(F.sum("ticks").over(preceding_window)),
                "sharing": count("*").over(full_window)
                - count("*").over(preceding_window),
            }
        )
        .withColumn("committed", explode("sizes"))
        .where(is_first_unmet_or_last)
        .groupBy(*POOL_KEY, "committed")
        .agg(sort_array(collect_list(hourly_cap)).alias("ceilings"))
    )


def _sum_over_hours(array_col: str, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` element-wise to `hours` and another hourly array, and sum as a double."""
    terms = zip_with("hours", array_col, lambda ticks, value: func(ticks, value))
    return aggregate(terms, lit(0.0), lambda acc, value: acc + value)
